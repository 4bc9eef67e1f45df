"""Fixed values of the exam data: hierarchy names, capital spelling, subjects.

They are plain data so that a caller can pass other values to the operators
that take them as parameters.
"""

# Country entity: key, display label and the environment of unsplit entities.
COUNTRY_KEY = "RO"
COUNTRY_LABEL = "ROMÂNIA"
GLOBAL = "GLOBAL"

# School environments.
URBAN = "URBAN"
RURAL = "RURAL"
ENVIRONMENTS = (URBAN, RURAL)

# The capital county code: its locality labels carry no county suffix.
CAPITAL_COUNTY = "S"

# Registry spelling of capital sectors, "ŞERBĂNEŞTI SECTORUL n", with cedilla
# letters (U+015E, U+0103, U+015E).  The sector alone becomes the locality.
CAPITAL_PREFIX = "ŞERBĂNEŞTI"

# School types: names starting with these words (any case) are high schools.
HIGH_SCHOOL_PREFIXES = ("liceul", "colegiul")
HIGH_SCHOOL = "liceu"
OTHER_SCHOOL = "scoala"

# Physical lines at the top of each registry export that hold no school.
PREAMBLE_LINES = 4

# Subjects: output name, then the input fields for initial, appeal and final mark.
SUBJECTS = (
    ("romanian", "ri", "ra", "rf"),
    ("maths", "mi", "ma", "mf"),
    ("mother_tongue", "lmi", "lma", "lmf"),
)

# Shares of the best candidates reported per entity, in percent.
TOP_SHARES = (10, 25, 50)

# Histogram bins: bin B counts scores in [B/10, B/10 + 0.5); bin 100 is 10.00 only.
BINS = tuple(range(100, 5, -5))

# Report entity levels.
LEVEL_COUNTRY, LEVEL_COUNTY, LEVEL_LOCALITY, LEVEL_SCHOOL = 0, 1, 2, 3
