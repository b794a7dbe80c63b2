"""Text normalisation as JVM-side column expressions.

title_case gives the same result as Python's ``str.title``: the text is cut into maximal runs
of cased letters and runs of everything else; in a cased run the first letter is title-cased
and the rest lower-cased; every other character is kept and ends a word. So ``pat's`` becomes
``Pat'S``, ``3rd`` becomes ``3Rd`` and ``old-fashioned`` becomes ``Old-Fashioned``. Spark's
``initcap`` alone splits only on spaces and would give ``Old-fashioned``.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cased letter is one with the Unicode Lowercase, Uppercase or Titlecase property.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
CASED_RUNS = f"[{_CASED}]+|[^{_CASED}]+"
STARTS_CASED = f"^[{_CASED}]"

# Values that count as missing in delimited text.
MISSING_MARKERS = ("", "NA", "N/A", "null", "NaN")


@lru_cache(maxsize=1)
def _special_title_map() -> dict[str, str]:
    """Characters that Spark's initcap (lower-case, then title-case the first letter) gets wrong
    when they start a word, mapped to their title case: those whose title case is longer than
    one character (ß -> Ss, ﬁ -> Fi) and those whose lower case is not a single character that
    title-cases back (İ, Georgian capitals). The table is derived from Python's own case rules.
    """
    table = {}
    for code in range(sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        titled = ch.title()
        lowered = ch.lower()
        if len(titled) > 1 or len(lowered) != 1 or lowered.title() != titled:
            table[ch] = titled
    return table


@lru_cache(maxsize=1)
def _without_title_form() -> str:
    """Lower-case letters that stay as they are at the start of a word, as ranges of a regex class.

    Spark's Unicode tables may be newer than Python's and know a title case for some of them.
    """
    letters = [c for c in range(sys.maxunicode + 1) if chr(c).islower() and chr(c).title() == chr(c)]
    runs = groupby(enumerate(letters), lambda pair: pair[1] - pair[0])
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ([code for _, code in pairs] for _, pairs in runs))


def _special_title_column() -> Column:
    table = _special_title_map()
    return F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair])


@lru_cache(maxsize=1)
def _plain_letters() -> str:
    """Latin letters that Spark's initcap treats like Python, as ranges of a regex class."""
    special = _special_title_map()
    letters = [c for c in range(0x250) if chr(c).isalpha() and chr(c) not in special
               and (chr(c).isupper() or (chr(c).islower() and chr(c).title() != chr(c)))]
    runs = groupby(enumerate(letters), lambda pair: pair[1] - pair[0])
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ([code for _, code in pairs] for _, pairs in runs))


# Ends a character after which a word starts; texts that hold it take the general path.
_WORD_END = "\x01"


def title_case(col: Column | str) -> Column:
    """Title-case a string column like Python's str.title; NULL stays NULL.

    Latin text takes fast paths through Spark's initcap, which starts a word after each space: ASCII letters and spaces
    as they are, other text with a space put after each character that isn't a letter for the time being.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(CASED_RUNS), 0)
    special = _special_title_column()

    def cap(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        kept = F.when(first.rlike(f"[{_without_title_form()}]"), first)
        head = F.coalesce(F.try_element_at(special, first), kept, F.initcap(first))
        return F.when(run.rlike(STARTS_CASED), F.concat(head, F.lower(F.substring(run, 2, 1 << 30)))).otherwise(run)

    general = F.array_join(F.transform(runs, cap), "")
    cut = F.regexp_replace(c, "([\\x02-@\\[-`{-\\x7F])", f"$1{_WORD_END} ")
    latin = F.replace(F.initcap(cut), F.lit(f"{_WORD_END} "), F.lit(""))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike("^[A-Za-z ]*$"), F.initcap(c))
        .when(c.rlike("^[\\x02-\\x7F]*$") | c.rlike(f"^[\\x02-\\x7F{_plain_letters()}]*$"), latin)
        .otherwise(general)
    )


def is_missing(col: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """True when a text value is NULL or one of the missing-value markers."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*markers)


def null_if_missing(col: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """The text value, or NULL when it is a missing-value marker."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing(c, markers), F.lit(None).cast("string")).otherwise(c)
