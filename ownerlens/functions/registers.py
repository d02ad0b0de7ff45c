"""Register numbers and register courts as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.functions import vocab
from ownerlens.functions.text import WORD, WS, ustrip

_TYPES = "|".join(vocab.REGISTER_TYPES)
# KEY: a register type, digits and an optional letter, white space optional between them.
_KEY = rf"({_TYPES}){WS}*(\d+){WS}*([A-Z])?"
# Rule 1: optional "AMTSGERICHT ", one word, separators, then KEY; the word is the court.
_WITH_COURT = rf"(?U)(?:AMTSGERICHT{WS}+)?({WORD}+)[\s\x{{1c}}-\x{{1f}},]+?{_KEY}"
# Rule 2: KEY anywhere.
_KEY_ANYWHERE = rf"(?U){_KEY}"
# Rule 3: the whole value is digits and an optional letter.
_DIGITS_ONLY = rf"(?U)^(\d+){WS}*([A-Z])?\z"
# Split of a canonical number: KEY at the start, trailing text ignored.
_KEY_AT_START = rf"(?U)^{_KEY}"


def city_to_court(city: Column | str,
                  mapping: Sequence[tuple[str, str]] = vocab.CITY_COURTS) -> Column:
    """Register court of a city: the court of the first key contained in the lower-cased
    city, else the city itself. NULL stays NULL and ``''`` stays ``''``."""
    c = F.col(city) if isinstance(city, str) else city
    low = F.lower(c)
    out = None
    for key, court in mapping:
        cond = low.contains(F.lit(key))
        out = F.when(cond, F.lit(court)) if out is None else out.when(cond, F.lit(court))
    return out.otherwise(c)


def _number(digits: Column, letter: Column) -> Column:
    return F.when(letter != "", F.concat(digits, F.lit(" "), letter)).otherwise(digits)


def register_normalize(register_raw: Column | str, city: Column | str) -> Column:
    """``struct(register_type, number, court)`` from free register text and the city.

    Rules, first that applies: (1) ``[AMTSGERICHT] <word> <separators> KEY`` anywhere, the
    word is the court; (2) KEY anywhere, the court comes from the city; (3) the value is
    digits and an optional letter, type HRB, court from the city. Otherwise all three are
    ``''``. NULL input counts as ``''``.
    """
    raw = F.col(register_raw) if isinstance(register_raw, str) else register_raw
    cty = F.coalesce(F.col(city) if isinstance(city, str) else city, F.lit(""))
    u = F.upper(ustrip(F.coalesce(raw, F.lit(""))))
    derived = city_to_court(cty)

    r1 = [F.regexp_extract(u, _WITH_COURT, i) for i in (1, 2, 3, 4)]
    r2 = [F.regexp_extract(u, _KEY_ANYWHERE, i) for i in (1, 2, 3)]
    r3 = [F.regexp_extract(u, _DIGITS_ONLY, i) for i in (1, 2)]

    rule1 = u.rlike(_WITH_COURT)
    rule2 = u.rlike(_KEY_ANYWHERE)
    rule3 = u.rlike(_DIGITS_ONLY)
    empty = F.lit("")
    reg_type = (F.when(rule1, r1[1]).when(rule2, r2[0]).when(rule3, F.lit("HRB"))
                .otherwise(empty))
    number = (F.when(rule1, _number(r1[2], r1[3])).when(rule2, _number(r2[1], r2[2]))
              .when(rule3, _number(r3[0], r3[1])).otherwise(empty))
    court = (F.when(rule1, r1[0]).when(rule2 | rule3, derived).otherwise(empty))
    return F.struct(reg_type.alias("register_type"), number.alias("number"),
                    court.alias("court"))


def canonical_register_num(register_type: Column, number: Column) -> Column:
    """``'<type> <number>'`` when both parts are non-empty, else ``''``."""
    return (F.when((register_type != "") & (number != ""),
                   F.concat(register_type, F.lit(" "), number))
            .otherwise(F.lit("")))


def register_key_split(register_num: Column | str) -> Column:
    """``struct(reg_type, digits, suffix)`` of a canonical register number.

    Only a key at the start counts; trailing text is ignored. No key gives three NULLs,
    an absent suffix a NULL suffix.
    """
    raw = F.col(register_num) if isinstance(register_num, str) else register_num
    u = F.upper(ustrip(F.coalesce(raw, F.lit(""))))
    ok = u.rlike(_KEY_AT_START)
    parts = [F.regexp_extract(u, _KEY_AT_START, i) for i in (1, 2, 3)]
    return F.struct(
        F.when(ok, parts[0]).alias("reg_type"),
        F.when(ok, parts[1]).alias("digits"),
        F.when(ok, F.nullif(parts[2], F.lit(""))).alias("suffix"),
    )
