"""Personal data in texts: e-mail and IP addresses, card, phone, bank and social security numbers.

Regular expressions propose spans, checksums and ranges confirm them, and words
near a span raise or lower its score.  Everything is a column expression, so a
text is read once where it lies and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwatch.llm.spans import with_spans

#: Countries by the length of their bank account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_LENGTHS.items())

#: Patterns. Guards such as (?<!...) and possessive repeats don't change what is
#: matched; they keep long runs of digits or letters from being tried over and over.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Score of a confirmed span without context.
WEIGHTS = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.4}
#: Words nearby that speak for a kind, in any case, and what they add.
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": "address|host|server|login", "card": "card|credit|visa|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|bank|account|transfer",
    "ssn": "social|security|ssn|taxpayer",
}
FOR, AGAINST = 0.2, 0.3
#: Words nearby that speak against any kind.
COUNTER_WORDS = "version|release|isbn|invoice|order|part no|serial"
#: Kinds that are kept whatever their score; the others need KEEP_SCORE.
CERTAIN = ("email", "ip", "card", "phone")
KEEP_SCORE = 0.5

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _confirmed(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(F.regexp_replace(text, " ", "")) == 1
    if kind == "ssn":
        return ~text.rlike("^(?:000|666|9)") & ~text.rlike("-00-|-0000$")
    return F.lit(True)


def _mod97(code: Column) -> Column:
    """ISO 7064 remainder: the first four characters go last, letters count 10 to 35."""
    turned = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))
    return F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda rest, c: F.when(c.rlike("^[0-9]$"), (rest * 10 + F.ascii(c) - 48) % 97)
        .when(c.rlike("^[A-Z]$"), (rest * 100 + F.ascii(c) - 55) % 97).otherwise(rest))


def _scored(kind: str, spans: Column) -> Column:
    near = lambda s: F.concat_ws(" ", s["before"], s["after"])
    score = lambda s: F.round(F.lit(WEIGHTS[kind])
                              + F.when(near(s).rlike(f"(?i){CONTEXT_WORDS[kind]}"), FOR).otherwise(0.0)
                              - F.when(near(s).rlike(f"(?i){COUNTER_WORDS}"), AGAINST).otherwise(0.0), 2)
    found = F.transform(F.filter(spans, lambda s: _confirmed(kind, s["text"])), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
        score(s).alias("score")))
    return found if kind in CERTAIN else F.filter(found, lambda s: s["score"] >= KEEP_SCORE)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans``.

    ``spans`` is an array of (kind, start, end, text, score), ordered by kind as
    in ``PATTERNS`` and then by start; positions count code points.  A null or
    empty text has an empty array.  Rows with a null id or the same id or text
    as another are treated like any other row; further columns are ignored.
    """
    text, number = F.col("text"), F.col("text").rlike(r"[0-9][\x20-]?[0-9]")
    guards = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": number,
              "phone": text.contains("+"), "iban": text.rlike("[A-Z]{2}[0-9]{2}"), "ssn": text.rlike("[0-9]-[0-9]")}
    found = with_spans(docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text")), "text",
                       {f"__{k}": (guards[k], p) for k, p in PATTERNS.items()})
    return found.select(id_col, F.concat(*[_scored(k, F.col(f"__{k}")) for k in PATTERNS]).alias("spans"))
