"""Text normalisation for place names.

Compatibility decomposition (Unicode NFKD) has no built-in Spark SQL function,
so it runs as a vectorised pandas UDF over Arrow batches; case folding and
blank handling around it stay JVM-side.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's code with the UDF, so Python workers need not have the
# package installed (a job submitted as a plain script still runs).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_marks(value: str) -> str:
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def _nfkd_without_marks(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else _strip_marks(v))


@pandas_udf(StringType())
def _composed_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).lower()))


def words_of(c: Column | str) -> Column:
    """The words of a text: runs of letters with their accents, in lower case and composed form."""
    return F.regexp_extract_all(_composed_lower(F.col(c) if isinstance(c, str) else c), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))


def normalize_text(c: Column | str) -> Column:
    """NFKD, combining marks removed, lower case, blanks trimmed, inner runs of
    white space made one space. NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    folded = F.lower(_nfkd_without_marks(col))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))
