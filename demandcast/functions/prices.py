"""Sale price text.

Prices arrive as text such as ``1,299.00``, ``12.5`` or `` 18.43 ``.  Every
comma is removed, then the outer white space, and the rest is read as a
decimal number rounded to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.sources.schemas import PRICE_TYPE


# Characters stripped from both ends of a price text.
WHITE_SPACE = " \t\r\n\f\v"


def clean_price_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.translate(col, ",", ""), F.lit(WHITE_SPACE))


def price_from_text(c: Column | str) -> Column:
    """Price text to ``DECIMAL(18,2)``; null when the text is no number."""
    return clean_price_text(c).try_cast(PRICE_TYPE)


def valid_price_text(c: Column | str) -> Column:
    return price_from_text(c).isNotNull()
