"""Word tokenizing as the stream word count does it.

Words are separated by single spaces only.  Trailing spaces are dropped (so
``"a b  "`` gives ``a, b``), an empty line is one empty word, and a line of
only spaces has no words.  Leading and doubled spaces give empty words; tabs,
carriage returns, punctuation, case and Unicode stay inside words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Words of a line as ARRAY<STRING>, in order."""
    body = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )
