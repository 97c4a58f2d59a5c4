"""Text expressions that stay inside the JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a name word starts: white space, hyphen, underscore,
# full stop, slash and apostrophe.
_WORD_BREAK = r"(?<=[\s\p{Z}\-_./'])"


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts at the beginning of the text or after white space, ``-``,
    ``_``, ``.``, ``/`` or an apostrophe, so ``anne-marie`` gives ``Anne-Marie``
    and ``o'brien`` gives ``O'Brien``.  Other characters, leading and trailing
    blanks included, are kept.  Plain ``initcap`` only breaks on spaces.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, _WORD_BREAK, -1)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """True when the text starts with ``prefix`` in any letter case (NULL for NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.substring(col, 1, len(prefix))) == F.lit(prefix.lower())
