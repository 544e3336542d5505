"""Synthetic training data for the PII model, for teams without annotated data of their own.

All values are fake: Spark fills a template with hash-selected characters and prepends a context cue.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import DataFrame, SparkSession

from nightsky.functions.columns import with_columns_no_pushdown
from nightsky.llm.columns import let_sql
from nightsky.llm.pii_candidates import luhn_check_sql

# The alphabet for each template placeholder. The % placeholder is a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "!": string.ascii_uppercase,
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_PHONE_TEMPLATES = (
    "### ### ####",
    "##########",
    "0### #######",
    "0# ## ## ## ##",
    "###-###-####",
    "###.###.####",
)
_LONG_NUMBER_TEMPLATES = (
    "4###############",
    "5### #### #### ####",
    "4###-####-####-####",
)
_ID_TEMPLATES = ("#########", "### ## ####", "############")
_UUID_TEMPLATE = "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^"
_KEY_TEMPLATES = (
    "^" * 32,
    "^" * 40,
    "^" * 64,
    "#" + "*" * 15,
    "*" * 20 + "#" + "*" * 15,
    _UUID_TEMPLATE,
)
_NEUTRAL_CUES = ("", "", "see ", "use ", '"', "| ", "value = ")

# Each entry is (whether the value is PII, value templates, context cues that may precede the value).
_TEMPLATE_FAMILIES = (
    (
        True,
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~é~ñ.##@~~~~#.example.com",
        ),
        _NEUTRAL_CUES,
    ),
    (
        True,
        ("~~~~ @ ~~~~~~~.net", "ü~~~~@~~~~~.de", "~~~~~~ (at) ~~~~ dot edu"),
        ("email ", "contact: ", ""),
    ),
    (
        True,
        ("(###) ###-####", "(###) ### ####", "###-###-####"),
        (*_NEUTRAL_CUES, "1 "),
    ),
    (
        True,
        _PHONE_TEMPLATES,
        ("phone: ", "call me on ", "Tel. ", "Telefon ", "mobile ", "teléfono ", "fax "),
    ),
    (
        True,
        ("4##############%", "5### #### #### ###%", "4###.####.####.###%"),
        (*_NEUTRAL_CUES, "12 ", "7 "),
    ),
    (True, _LONG_NUMBER_TEMPLATES, ("card number ", "Visa ", "tarjeta ", "carte: ")),
    (True, ("###-##-####",), ("SSN ", "", "social security no. ")),
    (
        True,
        _ID_TEMPLATES,
        ("passport ", "SSN: ", "patient no. ", "account number ", "Konto "),
    ),
    (
        True,
        (
            "DE## #### #### #### #### ##",
            "GB##!!!!##############",
            "ES######################",
        ),
        ("IBAN ", ""),
    ),
    (
        True,
        (
            "2###:^^^^:^^^^:^^^^:^^^:^^^^:^^:^^^^",
            "2###:^^^::^^^^:^^^^",
            "^#:^^:^^:^^:^^:^^",
        ),
        _NEUTRAL_CUES,
    ),
    (
        True,
        _KEY_TEMPLATES,
        (
            'token = "',
            "api_key=",
            "password: ",
            "Bearer ",
            'SECRET="',
            "access key ",
            "Passwort ",
        ),
    ),
    (True, ("sk_#" + "*" * 24, "ghp_#" + "*" * 35, "AKIA#" + "!" * 15), _NEUTRAL_CUES),
    (False, ("~~~~@#x.png", "~~~~~~@#.##.#", "~~~ @ ##.##"), _NEUTRAL_CUES),
    (
        False,
        (*_PHONE_TEMPLATES, *_ID_TEMPLATES, *_LONG_NUMBER_TEMPLATES),
        ("order ", "invoice no. ", "tracking: ", "serial ", "part ", "total "),
    ),
    (
        False,
        (
            "#######",
            "##########",
            "#.#######",
            "# ### ###",
            "## ## ## ## ##",
            "978-#-###-#####-#",
        ),
        _NEUTRAL_CUES,
    ),
    (
        False,
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "19##-20##",
            "1#:3#:4#",
            "20##-1#-2# 1#:2#:3#",
            "##.#.#####.###",
        ),
        _NEUTRAL_CUES,
    ),
    (
        False,
        ("19## 19## 20## 20##", "0.################", "#" * 24, "### ### ### ### ###"),
        _NEUTRAL_CUES,
    ),
    (
        False,
        _KEY_TEMPLATES,
        ("commit ", "sha256: ", "checksum ", 'hash = "', "uuid ", *_NEUTRAL_CUES),
    ),
    (
        False,
        ("~~~~~_~~~~~~_#", "~~~~~~~-20##-~~~~", "!~~~~~!~~~~~~##", "x86_64-~~~~~-~~~"),
        _NEUTRAL_CUES,
    ),
)

_PREFIXES = (
    "",
    "As noted before, ",
    "It was left here. ",
    "Das steht unten:\n",
    "Voici la suite, ",
    "y luego ",
)
_SUFFIXES = (
    "",
    ".",
    " and so on.",
    '" was set',
    ", und weiter",
    "!! ",
    "\nNext line",
    " | more",
    " 10 times",
)


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `n_rows` examples of `text` with its annotated PII `spans` (start, stop)."""

    def choice_sql(items: str, salt: str) -> str:
        return f"{items}[int(pmod(xxhash64({seed}, id, {salt}), size({items})))]"

    families = [
        dict(zip(("is_personal", "masks", "leads"), family))
        for family in _TEMPLATE_FAMILIES
    ]
    families = _json_literal_sql(
        families,
        "array<struct<is_personal: boolean, masks: array<string>, leads: array<string>>>",
    )
    alphabets = _json_literal_sql(
        {placeholder: list(alphabet) for placeholder, alphabet in _ALPHABETS.items()},
        "map<string, array<string>>",
    )
    random_char = let_sql(
        choice_sql("choices", "i"), choices=f"coalesce({alphabets}[mark], array(mark))"
    )
    luhn_valid_values = f"filter(transform(sequence(0, 9), d -> replace(filled, '%', string(d))), v -> {luhn_check_sql('v')})"
    text_parts = {
        "head": f"concat({choice_sql(_json_literal_sql(_PREFIXES), '-1')}, {choice_sql('family.leads', '-2')})",
        "value": let_sql(
            f"coalesce(get({luhn_valid_values}, 0), filled)",
            filled=f"array_join(transform(split({choice_sql('family.masks', '-3')}, ''), (mark, i) -> {random_char}), '')",
        ),
        "tail": choice_sql(_json_literal_sql(_SUFFIXES), "-4"),
    }
    span = "named_struct('start', length(head), 'stop', length(head) + length(value))"
    df = with_columns_no_pushdown(
        with_columns_no_pushdown(
            spark.range(n_rows), {"family": choice_sql(families, "-5")}
        ),
        text_parts,
    )
    spans = f"if(family.is_personal, array({span}), array()) AS spans"
    return df.selectExpr("concat(head, value, tail) AS text", spans)


def _json_literal_sql(value: object, schema: str = "array<string>") -> str:
    return f"from_json(r'{json.dumps(value)}', '{schema}')"
