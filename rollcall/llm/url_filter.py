"""Web addresses judged by host rules first, then by a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of an address in one pass.
A term counts only where no letter stands beside it, so that "essex" holds no
"sex".  A strict term weighs enough to block alone; soft terms block only when
several different ones occur.

A null address, or one without "://", has an empty host and path, fits no rule,
and is still searched for terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Terms that block alone: adult content, gambling, drug shops, spam farms.
# English first, then German, French, Spanish, Italian and Portuguese.
STRICT_TERMS = """
porn porno pornos pornography xxx xvideos hentai milf milfs camgirl camgirls webcamsex sexcam sexcams
escorts bdsm blowjob creampie gangbang upskirt nsfw sexshop sextoys
casino casinos jackpot jackpots sportsbook onlinecasino
viagra cialis levitra kamagra tramadol phentermine warez keygen keygens spam linkfarm
pornografie sexkontakte hobbyhuren nutten potenzmittel spielautomaten spielbank
pornographie salope salopes plancul branlette
pornografia putas follando tragamonedas tragaperras
puttane putaria cassinos
""".split()
# Terms that are common on such pages and also on good ones, in the same languages.
SOFT_TERMS = """
adult adults sex sexy nude nudes naked erotic erotica fetish cams dating hookup hookups escort lingerie
bet bets betting poker roulette blackjack slots bingo lottery gamble gambling odds wager bookmaker
pills pharmacy rx meds diet weightloss steroids cheap discount coupon coupons deals promo
free win winner winners prize prizes bonus crypto forex loan loans payday cash money earn rich
torrent torrents crack cracked nulled serial serials hack hacks cheats download farm click clicks ads
erotik nackt wetten sportwetten lotto gewinnspiel kredit rezeptfrei gratis kostenlos billig
sexe nue nues rencontres paris-sportifs loterie gratuit gratuits argent
sexo desnuda desnudas apuestas ruleta loteria dinero barato farmacia
sesso nuda scommesse lotteria soldi gratuito apostas dinheiro emprestimo
""".split()
STRICT_WEIGHT, SOFT_WEIGHT, BLOCK_WEIGHT = 3, 1, 3
VOCABULARY = {t: SOFT_WEIGHT for t in SOFT_TERMS} | {t: STRICT_WEIGHT for t in STRICT_TERMS}


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def found_terms(url: Column, vocabulary: Sequence[str]) -> Column:
    """The distinct vocabulary terms that stand alone in each address, sorted."""

    @F.arrow_udf(ArrayType(StringType()))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for value in batch.to_pylist():
                text = f" {value or ''} ".lower()
                rows.append(sorted({
                    term for end, term in automaton.iter(text)
                    if not text[end + 1].isalpha() and not text[end - len(term)].isalpha()
                }))
            yield pa.array(rows, pa.list_(pa.string()))

    return search(url)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, vocabulary: dict[str, int] | None = None) -> DataFrame:
    """Per page: host, path, the longest rule that fits, the terms found, and the verdict."""
    weights = VOCABULARY if vocabulary is None else vocabulary
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         found_terms(F.col("url"), list(weights)).alias("terms"))

    def first_fit(result) -> Column:
        """What ``result`` gives for the longest rule that fits."""
        chosen = [
            F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}"))
                   & F.col("path").startswith(r.path), F.lit(result(r)))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))
        ]
        return F.coalesce(*chosen, F.lit(None).cast("string"))

    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    weight = F.aggregate("terms", F.lit(0), lambda total, term: total + table[term])
    by_terms = F.when(weight >= BLOCK_WEIGHT, "block").otherwise("allow")
    return parts.select(
        "page_id", "host", "path",
        first_fit(lambda r: r.host + r.path).alias("rule"),
        F.coalesce(first_fit(lambda r: r.verdict), by_terms).alias("verdict"),
        "terms")
