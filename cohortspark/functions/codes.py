"""Code sets and lookups used by the cohort, vital and phenotype jobs.

Every set is a plain default that callers may replace.  ICD-9 codes for the
Angus severe-sepsis rule are undotted and matched by prefix; the diabetes
phenotype codes are dotted and matched exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Angus infection diagnosis prefixes, three characters (93 values).
INFECTION_PREFIXES_3 = (
    "001", "002", "003", "004", "005", "008", "009", "010", "011", "012",
    "013", "014", "015", "016", "017", "018", "020", "021", "022", "023",
    "024", "025", "026", "027", "030", "031", "032", "033", "034", "035",
    "036", "037", "038", "039", "040", "041", "090", "091", "092", "093",
    "094", "095", "096", "097", "098", "100", "101", "102", "103", "104",
    "110", "111", "112", "114", "115", "116", "117", "118", "320", "322",
    "324", "325", "420", "421", "451", "461", "462", "463", "464", "465",
    "481", "482", "485", "486", "494", "510", "513", "540", "541", "542",
    "566", "567", "590", "597", "601", "614", "615", "616", "681", "682",
    "683", "686", "730",
)
# Angus infection diagnosis prefixes, four characters.
INFECTION_PREFIXES_4 = ("5695", "5720", "5721", "5750", "5990", "7110", "7907", "9966", "9985", "9993")
# Angus infection diagnosis prefixes, five characters.
INFECTION_PREFIXES_5 = ("49121", "56201", "56203", "56211", "56213", "56983")
INFECTION_PREFIXES = INFECTION_PREFIXES_3 + INFECTION_PREFIXES_4 + INFECTION_PREFIXES_5

# Explicit severe sepsis and septic shock diagnosis prefixes.
EXPLICIT_SEPSIS_PREFIXES = ("99592", "78552")

# Acute organ dysfunction diagnosis prefixes.
ORGAN_DYSFUNCTION_PREFIXES = (
    "293", "458", "570", "584",
    "2866", "2869", "2874", "2875", "3481", "3483", "5734", "7855",
)

# Mechanical ventilation procedure prefixes.
VENTILATION_PREFIXES = ("9670", "9671", "9672")

# Vital-sign names and the chart item ids that carry them.
VITAL_ITEMS = {
    "heartRate": (211, 220045),
    "manualBP": (442, 224167),
    "respiration": (228234,),
    "oxygenSaturation": (228232,),
    "bloodTemperature": (226329,),
}
VITAL_NAMES = tuple(sorted(VITAL_ITEMS))
VITAL_ITEM_IDS = tuple(sorted(i for ids in VITAL_ITEMS.values() for i in ids))

# Note stop words (287 entries with repeats, 268 distinct), replacing Spark's English list.
NOTE_STOP_WORDS = (
    "were", "number", "year", "old", "number", "status", "report", "contrast", "continue", "history", "well",
    "medical", "icu", "noted", "total", "tablet", "note", "soft", "daily", "", "a", "an", "the", "and", "but",
    "if", "please", "\n", "she", "him", "her", "admission", "to", "on", "with", "for", "in", "was", "of", "it",
    "from", "is", "had", "have", "at", "no", "he", "this", "at", "there", "am", "patient", "hospital", "are",
    "o", "name", "s", "doctor", "as", "not", "mg", "ml", "or", "home", "left", "right", "today", "previous",
    "dl", "hr", "reason", "w", "be", "pm", "c", "pt", "htc", "during", "although", "remain", "small",
    "within", "gj", "po", "t", "ct", "up", "his", "a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k", "l",
    "m", "n", "o", "p", "q", "r", "s", "t", "u", "v", "w", "x", "y", "z", "imagine", "maybe", "plan",
    "action", "assesment", "care", "via", "cc", "ef", "rsc", "own", "real", "hoping", "mm", "onset", "date",
    "by", "has", "which", "kg", "due", "seen", "other", "assessed", "day", "last", "now", "given", "per",
    "hx", "bp", "bed", "bedtime", "since", "bs", "tf", "osh", "normal", "assessment", "when", "hct", "hours",
    "will", "needed", "ni", "remains", "meq", "been", "started", "iv", "may", "team", "that", "min", "first",
    "does", "meds", "more", "into", "did", "known", "also", "clip", "prior", "present", "clear", "out",
    "once", "medications", "namepattern", "signs", "lastname", "more", "recent", "large", "without",
    "admitted", "likely", "who", "comments", "labs", "code", "min", "first", "does", "final", "allow",
    "confirm", "goes", "friend", "thought", "perform", "represent", "advice", "former", "initial",
    "extremity", "markedly", "greater", "bfghijk", "dull", "environment", "acknowledge", "addition",
    "likewise", "began", "longest", "exit", "video", "communicated", "targeted", "view", "mmm", "serious",
    "effectively", "able", "however", "after", "end", "see", "put", "follow", "comparison", "all",
    "spokesperson", "more", "id", "done", "whnxcjojqj", "dome", "suddenly", "decisions", "asked",
    "becoming", "uncle", "oy", "correcting", "whom", "showing", "come", "performing", "fix", "arrested",
    "known", "who", "review", "new", "appears", "without", "first", "vs", "clear", "because", "so", "read",
    "placed", "though", "settings", "temp", "updated", "versed", "only", "ends", "looks", "friends",
    "transfer", "overall", "believe", "shortness", "final", "disease", "time", "found",
)

# Type-1 diabetes diagnosis codes (20), dotted.
T1DM_CODES = (
    "250.01", "250.03", "250.11", "250.13", "250.21", "250.23", "250.31", "250.33", "250.41", "250.43",
    "250.51", "250.53", "250.61", "250.63", "250.71", "250.73", "250.81", "250.83", "250.91", "250.93",
)
# Type-2 diabetes diagnosis codes (18), dotted.
T2DM_CODES = (
    "250.3", "250.32", "250.2", "250.22", "250.9", "250.92", "250.8", "250.82", "250.7", "250.72", "250.6",
    "250.62", "250.5", "250.52", "250.4", "250.42", "250.00", "250.02",
)
# Type-1 diabetes drugs (8), lower case.
T1DM_DRUGS = (
    "lantus", "insulin glargine", "insulin aspart", "insulin detemir", "insulin lente", "insulin nph",
    "insulin reg", "insulin,ultralente",
)
# Type-2 diabetes drugs, lower case; "glucatrol " keeps its trailing space.
T2DM_DRUGS = (
    "chlorpropamide", "diabinese", "diabanase", "diabinase", "glipizide", "glucotrol", "glucotrol xl",
    "glucatrol ", "glyburide", "micronase", "glynase", "diabetamide", "diabeta", "glimepiride", "amaryl",
    "repaglinide", "prandin", "nateglinide", "metformin", "rosiglitazone", "pioglitazone", "acarbose",
    "miglitol", "sitagliptin", "exenatide", "tolazamide", "acetohexamide", "troglitazone", "tolbutamide",
    "avandia", "actos", "actos", "glipizide",
)
# Diabetes-related diagnosis codes (55 distinct), dotted: they bar a patient from being a control.
DM_RELATED_CODES = (
    "790.21", "790.22", "790.2", "790.29", "648.81", "648.82", "648.83", "648.84", "648", "648", "648.01",
    "648.02", "648.03", "648.04", "791.5", "277.7", "V77.1", "256.4", "250.01", "250.03", "250.11",
    "250.13", "250.21", "250.23", "250.31", "250.33", "250.41", "250.43", "250.51", "250.53", "250.61",
    "250.63", "250.71", "250.73", "250.81", "250.83", "250.91", "250.93", "250.3", "250.32", "250.2",
    "250.22", "250.9", "250.92", "250.8", "250.82", "250.7", "250.72", "250.6", "250.62", "250.5",
    "250.52", "250.4", "250.42", "250.00", "250.02",
)

# Glucose tests that are abnormal at or above 110 (fasting) and above 110 (random).
FASTING_GLUCOSE_TESTS = ("Fasting Glucose", "Fasting blood glucose", "fasting plasma glucose")
RANDOM_GLUCOSE_TESTS = ("Glucose", "glucose", "Glucose, Serum")
GLUCOSE_THRESHOLD = 110.0


def distinct(values: Iterable[str]) -> list[str]:
    """Values once each, keeping their first-seen order."""
    return list(dict.fromkeys(values))


def prefix_match(code: Column, prefixes: Iterable[str]) -> Column:
    """True when ``code`` starts with one of ``prefixes`` as stored; null code gives false.

    One ``IN`` test per prefix length keeps the expression a hash-set lookup
    that Catalyst folds into the scan stage.
    """
    by_length: dict[int, list[str]] = {}
    for p in distinct(prefixes):
        by_length.setdefault(len(p), []).append(p)
    tests = [F.substring(code, 1, n).isin(ps) for n, ps in sorted(by_length.items())]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def vital_name(itemid: Column, items: dict[str, tuple[int, ...]] | None = None) -> Column:
    """Vital name of a chart item id, null for other items."""
    items = items or VITAL_ITEMS
    pairs = []
    for name, ids in items.items():
        for i in ids:
            pairs += [F.lit(i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), itemid)


def vital_item_ids(items: dict[str, tuple[int, ...]] | None = None) -> list[int]:
    items = items or VITAL_ITEMS
    return sorted(i for ids in items.values() for i in ids)


def _flag(match: Column) -> Column:
    return match.cast("int")


def infection_flag(code: Column, prefixes: Iterable[str] = INFECTION_PREFIXES) -> Column:
    """1 when a diagnosis code starts with an Angus infection prefix, else 0 (null code gives 0)."""
    return _flag(prefix_match(code, prefixes))


def explicit_sepsis_flag(code: Column, prefixes: Iterable[str] = EXPLICIT_SEPSIS_PREFIXES) -> Column:
    """1 for severe sepsis or septic shock codes, else 0."""
    return _flag(prefix_match(code, prefixes))


def organ_dysfunction_flag(code: Column, prefixes: Iterable[str] = ORGAN_DYSFUNCTION_PREFIXES) -> Column:
    """1 for acute organ dysfunction diagnosis codes, else 0."""
    return _flag(prefix_match(code, prefixes))


def ventilation_flag(code: Column, prefixes: Iterable[str] = VENTILATION_PREFIXES) -> Column:
    """1 for mechanical ventilation *procedure* codes, else 0."""
    return _flag(prefix_match(code, prefixes))


def in_code_set(col: Column, values: Iterable[str], fold_case: bool = False) -> Column:
    """Exact membership of ``col`` (lower-cased first when ``fold_case``); null gives false."""
    c = F.lower(col) if fold_case else col
    return F.coalesce(c.isin(distinct(values)), F.lit(False))
