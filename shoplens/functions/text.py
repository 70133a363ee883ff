"""Search keyword normalisation.

Spark has no Unicode NFKC function, so this one step is a vectorised pandas
UDF. Callers apply it to distinct keywords only, never once per action.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_keyword_text(text: str | None) -> str | None:
    """NFKC, lower case, trim, collapse inner white space; repeated until stable."""
    if text is None:
        return None
    while (out := " ".join(unicodedata.normalize("NFKC", text).lower().split())) != text:
        text = out
    return out


# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _normalise_keywords(texts: pd.Series) -> pd.Series:
    return texts.map(normalise_keyword_text)


def normalise_keyword(text: Column | str) -> Column:
    """Normalised keyword; case, full-width forms and extra spaces do not matter."""
    return _normalise_keywords(F.col(text) if isinstance(text, str) else text)
