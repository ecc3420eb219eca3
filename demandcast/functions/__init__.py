"""Column expressions shared by the operators."""

from demandcast.functions.dates import (
    day_key_to_date, valid_day_key, date_to_day_key, promo_text_to_date, valid_promo_text,
    epoch_day, day_key_literal,
)
from demandcast.functions.prices import clean_price_text, price_from_text, valid_price_text
from demandcast.functions.ratios import safe_ratio, fail_when

__all__ = [
    "day_key_to_date", "valid_day_key", "date_to_day_key", "promo_text_to_date",
    "valid_promo_text", "epoch_day", "day_key_literal",
    "clean_price_text", "price_from_text", "valid_price_text",
    "safe_ratio", "fail_when",
]
