"""Signatures of licences: keyword, label, priority and pattern.

Patterns are regular expressions over lower-case words with single spaces between
them; ``\\S+`` is any word.  A rule is tried only on texts that hold its keyword.
Priority 3 is a licence notice or identifier, 2 a name with its version, 1 a name.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """One signature."""

    keyword: str
    label: str
    priority: int
    pattern: str


# The phrases that are always reported, whatever else is found around them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The rarest word of each phrase; "mit" is a common word in German.
PHRASE_KEYWORDS = {
    "gnu general public license": "gnu",
    "apache license": "apache",
    "cc by": "cc",
    "mit license": "license",
}

# Labels of notices that are no licences with an identifier.
NO_IDENTIFIER = {"all-rights-reserved", "public-domain", "proprietary"}

SIGNATURES = r"""
apache apache-2.0 3 licensed under the apache licen[sc]e(?: version)? 2(?: 0)?
apache apache-2.0 2 apache(?: software)? licen[sc]e(?: version| v)? 2(?: 0)?
apache apache-2.0 2 apache 2(?: 0)?(?: licen[sc]ed?)?
apache apache-1.1 2 apache(?: software)? licen[sc]e(?: version)? 1 1
apache apache-1.0 2 apache(?: software)? licen[sc]e(?: version)? 1 0
apache apache-2.0 3 www apache org licenses license 2 0
gnu gpl-3.0 3 licensed under the gnu general public licen[sc]e(?: version)? 3(?: 0)?
gnu gpl-2.0 3 licensed under the gnu general public licen[sc]e(?: version)? 2(?: 0)?
gnu gpl-3.0 2 gnu general public licen[sc]e(?: version| v)? 3(?: 0)?
gnu gpl-2.0 2 gnu general public licen[sc]e(?: version| v)? 2(?: 0)?
gnu gpl-1.0 2 gnu general public licen[sc]e(?: version| v)? 1(?: 0)?
gnu gpl-or-later 3 terms of the gnu general public licen[sc]e as published by the free software foundation
gnu gpl 1 gnu gpl
gnu gpl-3.0 2 gnu gpl ?v?(?:ersion )?3
gnu lgpl 1 gnu (?:lesser|library) general public licen[sc]e
gnu lgpl-3.0 2 gnu lesser general public licen[sc]e(?: version| v)? 3(?: 0)?
gnu lgpl-2.1 2 gnu lesser general public licen[sc]e(?: version| v)? 2 1
gnu lgpl-2.0 2 gnu library general public licen[sc]e(?: version| v)? 2(?: 0)?
gnu agpl 1 gnu affero general public licen[sc]e
gnu agpl-3.0 2 gnu affero general public licen[sc]e(?: version| v)? 3(?: 0)?
gnu gfdl 1 gnu free documentation licen[sc]e
gnu gfdl-1.3 2 gnu free documentation licen[sc]e(?: version)? 1 3
gnu gfdl-1.2 2 gnu free documentation licen[sc]e(?: version)? 1 2
gnu gpl-3.0 3 www gnu org licenses gpl 3 0
gnu lgpl-2.1 3 www gnu org licenses (?:old licenses )?lgpl 2 1
gnu agpl-3.0 3 www gnu org licenses agpl 3 0
gplv3 gpl-3.0 2 gplv3
gplv2 gpl-2.0 2 gplv2
lgpl lgpl 1 lgpl
agpl agpl 1 agpl
gpl gpl 1 gpl
license mit 3 (?:released|licensed|distributed|available) under the(?: terms of the)? mit license
license mit 2 the mit license mit
license mit 1 mit license
licence mit 1 mit licence
licensed mit 1 mit licensed
opensource mit 3 opensource org licenses mit
permission mit 3 permission is hereby granted free of charge to any person obtaining a copy
permission isc 3 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
permission hpnd 3 permission to use copy modify and distribute this software and its documentation for any purpose
isc isc 1 isc licen[sc]ed?
redistribution bsd 3 redistribution and use in source and binary forms with or without modification are permitted
redistributions bsd 2 redistributions of source code must retain the above copyright notice
redistributions bsd 2 redistributions in binary form must reproduce the above copyright notice
endorse bsd-3-clause 3 may be used to endorse or promote products derived from this software
bsd bsd 1 bsd licen[sc]ed?
bsd bsd-2-clause 2 (?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?
freebsd bsd-2-clause 2 freebsd(?: licen[sc]e)?
bsd bsd-3-clause 2 (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?
bsd bsd-4-clause 2 (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?
bsd bsd-0-clause 2 (?:bsd 0 clause|0 clause bsd|zero clause bsd)(?: licen[sc]e)?
0bsd bsd-0-clause 2 0bsd(?: licen[sc]e)?
mozilla mpl 1 mozilla public licen[sc]e
mozilla mpl-2.0 2 mozilla public licen[sc]e(?: version| v)? 2(?: 0)?
mozilla mpl-1.1 2 mozilla public licen[sc]e(?: version| v)? 1 1
mozilla mpl-2.0 3 subject to the terms of the mozilla public licen[sc]e
mozilla mpl-2.0 3 mozilla org mpl 2 0
eclipse epl 1 eclipse public licen[sc]e
eclipse epl-2.0 2 eclipse public licen[sc]e(?: version| v)? 2(?: 0)?
eclipse epl-1.0 2 eclipse public licen[sc]e(?: version| v)? 1(?: 0)?
eclipse edl-1.0 2 eclipse distribution licen[sc]e(?: version| v)?(?: 1 0)?
cddl cddl 1 cddl
development cddl 2 common development and distribution licen[sc]e
common cpl-1.0 2 common public licen[sc]e(?: version)?(?: 1 0)?
common cpal-1.0 2 common public attribution licen[sc]e
microsoft ms-pl 2 microsoft public licen[sc]e
microsoft ms-rl 2 microsoft reciprocal licen[sc]e
artistic artistic 1 artistic licen[sc]e
artistic artistic-2.0 2 artistic licen[sc]e(?: version)? 2(?: 0)?
artistic artistic-1.0 2 artistic licen[sc]e(?: version)? 1(?: 0)?
boost bsl-1.0 2 boost software licen[sc]e(?: version)?(?: 1 0)?
zlib zlib 1 zlib(?: libpng)? licen[sc]e
libpng libpng 1 libpng licen[sc]e
openssl openssl 1 openssl licen[sc]e
python psf-2.0 2 python software foundation licen[sc]e(?: version 2)?
php php-3.01 2 php licen[sc]e(?: version)?(?: 3 01)?
ruby ruby 1 ruby licen[sc]e
perl perl 2 same terms as perl(?: 5)?(?: itself)?
unlicense unlicense 1 (?:the )?unlicense
unencumbered unlicense 3 this is free and unencumbered software released into the public domain
wtfpl wtfpl 1 wtfpl
european eupl 1 european union public licen[sc]e
european eupl-1.2 2 european union public licen[sc]e(?: version| v)? 1 2
cecill cecill 1 cecill(?: \S+)? licen[sc]e
academic afl-3.0 2 academic free licen[sc]e(?: version| v)?(?: 3 0)?
open osl-3.0 2 open software licen[sc]e(?: version| v)?(?: 3 0)?
open ofl-1.1 2 open font licen[sc]e(?: version)?(?: 1 1)?
open odbl-1.0 2 open (?:data commons open )?database licen[sc]e
open odc-by-1.0 2 open data commons attribution licen[sc]e
open ogl-3.0 2 open government licen[sc]e(?: version| v)?(?: 3 0)?
openldap openldap 2 openldap public licen[sc]e
sil ofl-1.1 2 sil open font licen[sc]e(?: version)?(?: 1 1)?
commons cc 1 creative commons(?: licen[sc]es?)?
commons cc-by 2 creative commons attribution(?: licen[sc]e)?
commons cc-by-4.0 2 creative commons attribution(?: international)? 4 0(?: international)?
commons cc-by-3.0 2 creative commons attribution 3 0(?: unported)?
commons cc-by-sa 2 creative commons attribution share ?alike(?: licen[sc]e)?
commons cc-by-sa-4.0 3 creative commons attribution share ?alike 4 0(?: international)?
commons cc-by-sa-3.0 3 creative commons attribution share ?alike 3 0(?: unported)?
commons cc-by-nc 2 creative commons attribution non ?commercial(?: licen[sc]e)?
commons cc-by-nc-4.0 3 creative commons attribution non ?commercial 4 0(?: international)?
commons cc-by-nc-sa 3 creative commons attribution non ?commercial share ?alike(?: \d 0)?
commons cc-by-nc-nd 3 creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: \d 0)?
commons cc-by-nd 3 creative commons attribution no ?deriv(?:ative)?s?(?: \d 0)?
commons cc0-1.0 3 creative commons(?: cc0)? (?:zero|public domain dedication)
commons cc0-1.0 3 creative commons cc0
cc0 cc0-1.0 2 cc0(?: 1 0)?(?: universal)?
cc cc0-1.0 2 cc zero
cc cc-by-4.0 2 cc by 4 0
cc cc-by-3.0 2 cc by 3 0
cc cc-by-2.0 2 cc by 2 [05]
cc cc-by-sa 2 cc by sa
cc cc-by-sa-4.0 3 cc by sa 4 0
cc cc-by-sa-3.0 3 cc by sa 3 0
cc cc-by-nc 2 cc by nc
cc cc-by-nc-4.0 3 cc by nc 4 0
cc cc-by-nc-3.0 3 cc by nc 3 0
cc cc-by-nd 2 cc by nd
cc cc-by-nd-4.0 3 cc by nd 4 0
cc cc-by-nc-sa 3 cc by nc sa(?: \d 0)?
cc cc-by-nc-nd 3 cc by nc nd(?: \d 0)?
creativecommons cc-by 3 creativecommons org licenses by
creativecommons cc-by-sa 3 creativecommons org licenses by sa
creativecommons cc-by-nc 3 creativecommons org licenses by nc
creativecommons cc-by-nd 3 creativecommons org licenses by nd
creativecommons cc-by-nc-sa 3 creativecommons org licenses by nc sa
creativecommons cc-by-nc-nd 3 creativecommons org licenses by nc nd
creativecommons cc0-1.0 3 creativecommons org publicdomain zero
domain public-domain 1 (?:in|into|to) the public domain
domain public-domain 2 dedicated to the public domain
reserved all-rights-reserved 1 all rights reserved
permission all-rights-reserved 2 may not be (?:reproduced|copied|distributed) without (?:the )?(?:prior )?(?:written )?permission
eula proprietary 1 eula
proprietary proprietary 2 proprietary and confidential
llama llama 2 llama \d(?: \d)? community licen[sc]e
openrail openrail 1 openrail(?: m)?
responsible openrail 2 responsible ai licen[sc]e
elastic elastic-2.0 2 elastic licen[sc]e(?: 2 0)?
server sspl-1.0 2 server side public licen[sc]e
business busl-1.1 2 business source licen[sc]e(?: 1 1)?
""".strip()


def license_rules() -> list[LicenseRule]:
    """All signatures, and for each label its identifier tag and a "licensed under" notice."""
    rules = []
    for line in SIGNATURES.splitlines():
        keyword, label, priority, pattern = line.split(" ", 3)
        rules.append(LicenseRule(keyword, label, int(priority), pattern))
    for label in sorted({r.label for r in rules} - NO_IDENTIFIER):
        words = label.replace("-", " ").replace(".", " ")
        rules.append(LicenseRule("spdx", label, 3, f"spdx licen[sc]e identifier {words}"))
        keyword = "licensed" if label == "mit" else words.split()[0]
        rules.append(LicenseRule(keyword, label, 3, f"licensed under(?: the)? {words}"))
    return rules
