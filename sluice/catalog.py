"""Configuration of the game-catalog feed: field lists, the language dictionary, owner bands.

Nothing outside this module names a game-specific constant.
"""

from __future__ import annotations

# Language names shortened to two-letter codes in the curated table (52 names, 46 codes).
# Matching is exact and case-sensitive; a name that is not listed passes through unchanged.
LANGUAGE_CODES: dict[str, str] = {
    "English": "EN",
    "Spanish": "ES",
    "Spanish - Spain": "ES",
    "Spanish - Latin America": "ES",
    "Chinese": "ZH",
    "Simplified Chinese": "ZH",
    "Traditional Chinese": "ZH",
    "Hindi": "HI",
    "Arabic": "AR",
    "Portuguese": "PT",
    "Portuguese - Brazil": "PT",
    "Portuguese - Portugal": "PT",
    "Bengali": "BN",
    "Russian": "RU",
    "Japanese": "JA",
    "Punjabi": "PA",
    "German": "DE",
    "Javanese": "JV",
    "Malay": "MS",
    "Telugu": "TE",
    "Vietnamese": "VI",
    "Korean": "KO",
    "French": "FR",
    "Marathi": "MR",
    "Tamil": "TA",
    "Urdu": "UR",
    "Turkish": "TR",
    "Italian": "IT",
    "Thai": "TH",
    "Persian": "FA",
    "Polish": "PL",
    "Pashto": "PS",
    "Kannada": "KN",
    "Dutch": "NL",
    "Swedish": "SV",
    "Greek": "EL",
    "Czech": "CS",
    "Romanian": "RO",
    "Hungarian": "HU",
    "Danish": "DA",
    "Finnish": "FI",
    "Bulgarian": "BG",
    "Slovak": "SK",
    "Lithuanian": "LT",
    "Latvian": "LV",
    "Estonian": "ET",
    "Slovenian": "SL",
    "Croatian": "HR",
    "Icelandic": "IS",
    "Norwegian": "NO",
    "Irish": "GA",
    "Albanian": "SQ",
}

# The fourteen owner-band labels, lowest first. A band's index is its position in this list.
OWNER_BANDS: list[str] = [
    "0 .. 20,000",
    "20,000 .. 50,000",
    "50,000 .. 100,000",
    "100,000 .. 200,000",
    "200,000 .. 500,000",
    "500,000 .. 1,000,000",
    "1,000,000 .. 2,000,000",
    "2,000,000 .. 5,000,000",
    "5,000,000 .. 10,000,000",
    "10,000,000 .. 20,000,000",
    "20,000,000 .. 50,000,000",
    "50,000,000 .. 100,000,000",
    "100,000,000 .. 200,000,000",
    "200,000,000 .. 500,000,000",
]

# Fields of one detail record and their Spark types. score_rank, price, initialprice and discount
# arrive as text or numbers and are kept as text; tags is a map from tag name to vote weight.
DETAIL_FIELDS: list[tuple[str, str]] = [
    ("appid", "bigint"),
    ("name", "string"),
    ("developer", "string"),
    ("publisher", "string"),
    ("score_rank", "string"),
    ("positive", "bigint"),
    ("negative", "bigint"),
    ("userscore", "bigint"),
    ("owners", "string"),
    ("average_forever", "bigint"),
    ("average_2weeks", "bigint"),
    ("median_forever", "bigint"),
    ("median_2weeks", "bigint"),
    ("price", "string"),
    ("initialprice", "string"),
    ("discount", "string"),
    ("ccu", "bigint"),
    ("languages", "string"),
    ("genre", "string"),
    ("tags", "map<string,bigint>"),
]

# Fields that hold text in the target even when the source sends a number.
TEXT_OR_NUMBER_FIELDS: frozenset[str] = frozenset({"score_rank", "price", "initialprice", "discount"})

# Summary-record fields of a catalog page (the detail fields up to ccu).
CATALOG_FIELDS: list[tuple[str, str]] = DETAIL_FIELDS[: [n for n, _ in DETAIL_FIELDS].index("ccu") + 1]

# Curated (serving) table: the detail record without tags and languages, plus languagesAbbs.
CURATED_COLUMNS: list[str] = [n for n, _ in DETAIL_FIELDS if n not in ("tags", "languages")] + ["languagesAbbs"]

# String columns of the serving table, whose warehouse width is limited.
SERVING_TEXT_COLUMNS: list[str] = [
    "name", "developer", "publisher", "score_rank", "owners", "price",
    "initialprice", "discount", "genre", "languagesAbbs",
]
SERVING_WIDTH = 255

# Columns tracked by the type-2 history of an app.
TRACKED_COLUMNS: list[str] = ["owners", "price", "discount", "ccu"]

# Columns compared when diffing two runs of the catalog.
DIFF_COLUMNS: list[str] = ["name", "publisher", "owners", "price", "discount", "languages", "genre", "tags"]

# Suffix of the validation run name, after the %Y%m%d-%H%M%S timestamp.
RUN_NAME_SUFFIX = "-my-run-name-template"

# Prefix of the wide tag columns.
TAG_PREFIX = "tag_"

# Suite that gates publication of the curated snapshot.
GATE_SUITE = "catalog"
