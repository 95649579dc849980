"""Business rules for imputation."""

from dataclasses import dataclass

MEASURES = ("price", "quantity")

# Simple fallback levels and their grouping keys, from most to least specific.
SIMPLE_LEVELS = {
    "brand_category": ("brand_id", "primary_category_id"),
    "brand": ("gender", "retailer_type", "brand_id"),
    "category": ("gender", "retailer_type", "primary_category_id"),
    "retailer": ("gender", "retailer_id"),
    "demographic": ("gender", "education", "state"),
    "gender": ("gender",),
}
PRODUCT_LEVEL = "retailer_upc"
FALLBACK_LEVELS = {PRODUCT_LEVEL: ("retailer_id", "upc"), **SIMPLE_LEVELS}


@dataclass(frozen=True)
class OutlierRules:
    """Thresholds above which a value is treated as a scan error.

    The defaults preserve the legacy report's quirks because downstream figures depend on
    them. Setting ``corrected`` applies these fixes:

    * duplicate rows count once instead of fanning out;
    * a value exactly ``mode_margin`` above the mode is capped instead of ignored;
    * the product-level quantity average uses quantities, where the legacy report uses prices;
    * a product has one average per retailer, so multiple categories don't fan out lines;
    * a total exactly at ``total_limit`` is kept, and a replaced total is always flagged;
    * receipts without items get no imputed price or quantity.
    """

    price_limit: int = 1000
    quantity_limit: int = 50
    total_limit: int = 1000
    summed_price_limit: int = 100
    mode_margin: int = 10
    as_of_year: int = 2025
    corrected: bool = False

    def limit(self, measure: str) -> int:
        return {"price": self.price_limit, "quantity": self.quantity_limit}[measure]


LEGACY_RULES = OutlierRules()
CORRECTED_RULES = OutlierRules(corrected=True)
