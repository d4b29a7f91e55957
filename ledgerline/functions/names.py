"""Person names: full-name styles and accent folding for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Precomposed accented capitals and their plain letters, for folding names.
FOLD_WIDE_FROM = "ÁÀÄÂÉÈËÊÍÌÏÎÓÒÖÔÚÙÜÛÑ"
FOLD_WIDE_TO = "AAAAEEEEIIIIOOOOUUUUN"
# The narrower map used when folding marital-status names.
FOLD_STATUS_FROM = "ÁÉÍÓÚÜÑ"
FOLD_STATUS_TO = "AEIOUUN"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold(col: str | Column, src: str = FOLD_WIDE_FROM, dst: str = FOLD_WIDE_TO) -> Column:
    """Trim spaces, upper-case and replace precomposed accented letters.

    Decomposed combining marks and U+FFFD are left as they are, so folding a
    folded value changes nothing.
    """
    return F.translate(F.upper(F.trim(_c(col))), src, dst)


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def name_fixed(first, middle, last, mother) -> Column:
    """Each part trimmed, null as empty, joined by single spaces (gaps stay visible)."""
    return F.concat_ws(" ", *[_blank(F.trim(_c(p))) for p in (first, middle, last, mother)])


def name_compact(first, middle, last, mother) -> Column:
    """First, middle plus a space only when present, last, a space and the mother's name.

    Parts are not trimmed; only the outer spaces of the whole are.
    """
    m = _c(middle)
    middle_part = F.when(m.isNotNull() & (m != ""), F.concat(m, F.lit(" "))).otherwise(F.lit(""))
    return F.trim(F.concat(_c(first), F.lit(" "), middle_part, _c(last), F.lit(" "),
                           _blank(_c(mother))))


def name_upper_joined(first, middle, last, mother, width: int | None = None) -> Column:
    """Upper-cased parts, null as empty, single-space joined, outer spaces trimmed, cut."""
    whole = F.trim(F.upper(F.concat_ws(" ", *[_blank(_c(p)) for p in (first, middle, last, mother)])))
    return F.substring(whole, 1, width) if width else whole


def full_names(df: DataFrame, parts: tuple[str, str, str, str], out: str, style: str = "fixed",
               width: int | None = None) -> DataFrame:
    """Add a full-name column in the ``fixed``, ``compact`` or ``upper`` style."""
    styles = {"fixed": name_fixed, "compact": name_compact}
    if style == "upper":
        return df.withColumn(out, name_upper_joined(*parts, width=width))
    c = styles[style](*parts)
    return df.withColumn(out, F.substring(c, 1, width) if width else c)


def fold_text(df: DataFrame, columns: list[str], wide: bool = True, suffix: str = "_folded") -> DataFrame:
    """Add folded copies of ``columns`` (wide map for names and labels, narrow for statuses)."""
    src, dst = (FOLD_WIDE_FROM, FOLD_WIDE_TO) if wide else (FOLD_STATUS_FROM, FOLD_STATUS_TO)
    for c in columns:
        df = df.withColumn(f"{c}{suffix}", fold(c, src, dst))
    return df
