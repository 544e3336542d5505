"""SQL builders for PII detection: rule-based matches, high-recall candidates and candidate features.

Every expression works within a row, in time linear in the text length. To ensure this, the patterns never backtrack
into a repeated group, which would overflow the JVM stack, and never restart inside a run that just failed to match.
"""

from __future__ import annotations

from nightsky.llm.columns import let_sql, prefix_scan_sql


def digits_sql(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_check_sql(value: str) -> str:
    doubled_digit_sums = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    to_term = f"(digit, i) -> if(i % 2 = 0, ascii(digit) - 48, get({doubled_digit_sums}, ascii(digit) - 48))"
    reversed_digits = f"reverse(regexp_extract_all({value}, '[0-9]', 0))"
    return f"aggregate(transform({reversed_digits}, {to_term}), 0L, (total, term) -> total + term) % 10 = 0"


# Kinds that are always treated as PII, each with a regex and a SQL predicate that validates a match `m`.
BASE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(m.value, '[.]'), part -> try_cast(part AS int) <= 255)",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        f"length({digits_sql('m.value')}) IN (13, 14, 15, 16, 17, 18, 19) AND {luhn_check_sql('m.value')}",
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"{digits_sql('m.value')} RLIKE '^[0-9]{{9,15}}$'",
    ),
}

# High-recall patterns. Their matches may overlap and count as PII only if the model accepts them.
CANDIDATE_PATTERNS = {
    "mailbox": (
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?i: ?@ ?| ?[\[(]at[\])] ?)"
        r"[\p{L}0-9-]++(?:(?i:\.| ?[\[(]dot[\])] ?| dot )[\p{L}0-9-]++)++"
    ),
    "card_number": r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])",
    "national_id": r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
    "local_phone": r"(?<![0-9])\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
    "device_address": r"(?<![A-Za-z0-9:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![A-Za-z0-9:])",
    "number": r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+",
}

# Positive and negative context keywords that may precede a candidate, in English, German, French and Spanish.
_CUE_PATTERNS = (
    "phone|tel|telefon|téléphone|teléfono|mobile|call|fax|whatsapp",
    "card|visa|mastercard|karte|carte|tarjeta",
    "ssn|security|passport|taxpayer|patient|account|iban|konto|compte|cuenta",
    "token|key|apikey|secret|password|passwort|passe|clave|bearer",
    "mail|email|contact|write|kontakt|correo",
    "order|invoice|isbn|serial|tracking|ticket|part|total|population|build|version|timestamp",
    "commit|sha|md|hash|checksum|digest|revision|uuid|file",
)

_FORMAT_PATTERNS = (
    r"^\([0-9]{3}\)",
    r"^(?:sk|pk|ghp|xoxb|AKIA)",
    r"^[0-9A-Fa-f]+$",
    r"^(?:19|20)[0-9]{2}-[01][0-9]-",
    r"^0",
    r"(?i)\.(?:png|jpg|svg|js|[0-9]+)$",
)

# SQL expressions for the features of a candidate `m`. Each is a small non-negative integer.
FEATURES = (
    *(f"int(m.kind = '{kind}')" for kind in CANDIDATE_PATTERNS),
    "least(length(m.value), 63)",
    *(
        f"least(regexp_count(m.value, '[{chars}]'), 63)"
        for chars in ("0-9", "A-Za-z", " ", ".", "-", ":")
    ),
    *(f"int(m.value RLIKE r'{pattern}')" for pattern in _FORMAT_PATTERNS),
    f"int(length(m.value) < 40 AND {luhn_check_sql('m.value')})",
    "int(m.before RLIKE '[A-Za-z0-9][_:.-]?$')",
    "int(m.after RLIKE '^[_:.-]?[A-Za-z0-9]')",
    "int(m.before RLIKE '[0-9] $')",
    "int(m.after RLIKE '^ [0-9]')",
    *(
        rf"int(lower(m.before) RLIKE r'(?<!\p{{L}})(?:{cues})(?!\p{{L}})')"
        for cues in _CUE_PATTERNS
    ),
)

# Every pattern requires one of these characters, so texts without any are skipped.
PREFILTER_PATTERN = r"[0-9@\[(]"

_CONTEXT_CHARS = 28


def base_matches_sql(text: str) -> str:
    """Return SQL for the `BASE_RULES` matches: leftmost, non-overlapping per kind, sorted by kind and then start."""
    matches = (
        f"filter({_matches_sql(text, kind, pattern)}, m -> {predicate})"
        for kind, (pattern, predicate) in BASE_RULES.items()
    )
    return f"concat({', '.join(matches)})"


def candidates_sql(text: str) -> str:
    """Return SQL for all `CANDIDATE_PATTERNS` matches, each with its `kind`, `start`, `stop` and `features`."""
    matches = ", ".join(
        _matches_sql(text, kind, pattern)
        for kind, pattern in CANDIDATE_PATTERNS.items()
    )
    return f"transform(concat({matches}), m -> struct(m.kind, m.start, m.stop, array({', '.join(FEATURES)}) AS features))"


def _matches_sql(text: str, kind: str, pattern: str) -> str:
    """Return SQL for the matches of `pattern`, with their offsets and surrounding context.

    Both are derived from the gaps between matches, because Spark can only index a string by scanning from its start.
    """
    match_struct = f"""named_struct(
        'kind', '{kind}', 'start', stops[i] - length(hit), 'stop', stops[i], 'value', hit,
        'before', substr(gaps[i], -{_CONTEXT_CHARS}), 'after', substr(gaps[i + 1], 1, {_CONTEXT_CHARS})
    )"""
    matches = let_sql(
        f"transform(hits, (hit, i) -> {match_struct})",
        gaps=f"split({text}, r'{pattern}', -1)",
        stops=prefix_scan_sql(
            "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
        ),
    )
    return let_sql(
        f"if(size(hits) = 0, array(), {matches})",
        hits=f"regexp_extract_all({text}, r'{pattern}', 0)",
    )
