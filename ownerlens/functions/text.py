"""Column expressions for names, shares and file names.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation (or, inside array lambdas, in the JVM) with no Python per row. Regexes use
Java's ``(?U)`` flag so that ``\\s``, ``\\d`` and ``\\w`` are Unicode-aware; white space
also covers the ASCII separators U+001C..U+001F, which Python-based tools strip too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ownerlens.functions import vocab

# One white-space character: Unicode white space (no-break space included) and U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
# One word character: Unicode letters, digits and underscore.
WORD = r"[\p{L}\p{N}_]"


def _lit_or_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_lit_or_col(c), rf"(?U)^{WS}+|{WS}+\z", "")


def name_clean(c: Column | str) -> Column:
    """Collapse white-space runs to one space, strip, then drop trailing commas.

    The order matters: ``'Name ,'`` keeps its inner space and becomes ``'Name '``.
    """
    collapsed = F.regexp_replace(_lit_or_col(c), rf"(?U){WS}+", " ")
    return F.regexp_replace(ustrip(collapsed), r",+\z", "")


def contains_any(c: Column, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words`` as a literal substring."""
    out = F.lit(False)
    for w in words:
        out = out | c.contains(F.lit(w))
    return out


def literal_alternation(words: Iterable[str]) -> str:
    """A Java regex that finds any of ``words`` as a literal substring."""
    return "|".join(r"\Q" + w + r"\E" for w in words)


def contains_any_literal(c: Column, words: Iterable[str]) -> Column:
    """``contains_any`` as one regex: a single expression node instead of one per word,
    which keeps plans that apply it inside many lambdas small."""
    return c.rlike(literal_alternation(words))


def name_keep(c: Column | str, stop_words: Iterable[str] = vocab.STOP_WORDS) -> Column:
    """True for a plausible owner name: at least 3 characters once stripped and free of
    every stop word (compared in lower case, as substrings)."""
    t = ustrip(_lit_or_col(c))
    low = F.lower(t)
    return (F.length(t) >= 3) & ~contains_any_literal(low, [w.lower() for w in stop_words])


def is_natural_person(c: Column | str, markers: Iterable[str] = vocab.LEGAL_MARKERS,
                      max_words: int = 5) -> Column:
    """Natural person unless the upper-cased name contains a legal-form marker, has more
    than ``max_words`` white-space separated words, or contains a digit."""
    name = _lit_or_col(c)
    up = F.upper(name)
    legal = contains_any_literal(up, sorted({m.upper() for m in markers}))
    words = F.regexp_count(name, F.lit(rf"(?U)[^\s\x{{1c}}-\x{{1f}}]+"))
    digit = name.rlike(r"(?U)\d")
    return ~(legal | (words > max_words) | digit)


_PCT = rf"(?U)(\d+(?:[.,]\d+)?){WS}*%"
_EUR = rf"(?U)([\d.]+(?:,\d+)?){WS}*(?:EUR|€)"


def share_normalize(c: Column | str) -> Column:
    """Share as a number from German text.

    A percentage (``50,00 %``, ``25.5%``) wins; either mark is the decimal point. Else a
    euro amount (``25.000,00 EUR``, ``12.500 €``): dots are thousands marks. Anything else
    is NULL, a bare number and a match without digits included.
    """
    s = _lit_or_col(c)
    pct = F.regexp_replace(F.regexp_extract(s, _PCT, 1), ",", ".")
    eur = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, _EUR, 1), r"\.", ""), ",", ".")
    return (F.when(s.rlike(_PCT), pct.try_cast("double"))
            .when(s.rlike(_EUR), F.when(eur.rlike(r"\d"), eur.try_cast("double"))))


def file_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(_lit_or_col(path), "/", -1)


def file_extension(path: Column | str) -> Column:
    """The file name's text from its last dot, NULL when the name has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1)))


def document_kind(path: Column | str) -> Column:
    """``pdf``, ``tif`` or ``unsupported`` by the lower-cased extension."""
    ext = F.lower(file_extension(path))
    return (F.when(ext == ".pdf", "pdf")
            .when(ext.isin(".tif", ".tiff"), "tif")
            .otherwise("unsupported"))


def file_pseudonym(path: Column | str) -> Column:
    """First 8 hex digits of the SHA-256 of the base file name (UTF-8)."""
    return F.substring(F.sha2(file_name(path), 256), 1, 8)


def starts_with_pdf_magic(content: Column | str) -> Column:
    """True when the bytes start with ``%PDF``; NULL or short content is false."""
    head = F.substring(_lit_or_col(content), 1, 4)
    return F.coalesce(head == F.lit(bytearray(b"%PDF")), F.lit(False))


def document_key(register_num: Column | str, max_len: int = 200) -> Column:
    """Safe storage name of a company document as ``struct(key, error)``.

    Blank text and path-like text are rejected; characters other than word characters,
    white space and ``-`` are deleted; runs of ``-``, ``_`` and white space become one
    ``_``; the result is cut to ``max_len``, trimmed of ``_`` and, if it is a reserved
    device name, prefixed with ``file_``.
    """
    raw = F.coalesce(_lit_or_col(register_num), F.lit(""))
    kept = F.regexp_replace(raw, rf"(?U)[^\p{{L}}\p{{N}}_\s\x{{1c}}-\x{{1f}}-]", "")
    joined = F.regexp_replace(kept, rf"(?U)[-_\s\x{{1c}}-\x{{1f}}]+", "_")
    cut = F.substring(joined, 1, max_len)
    trimmed = F.regexp_replace(cut, r"^_+|_+\z", "")
    reserved = F.upper(trimmed).isin(*vocab.RESERVED_FILE_NAMES)
    key = F.when(reserved, F.concat(F.lit("file_"), trimmed)).otherwise(trimmed)
    error = (F.when(ustrip(raw) == "", F.lit("empty name"))
             .when(raw.contains("..") | raw.contains("/") | raw.contains("\\"),
                   F.lit("path traversal"))
             .when(trimmed == "", F.lit("nothing left after sanitising")))
    return F.struct(F.when(error.isNull(), key).alias("key"), error.alias("error"))
