"""Entry points that run the sales analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import (
    buyers,
    categories,
    cube,
    differences,
    items,
    prices,
    products,
    revenue,
    traffic,
)
from tillroll.sources.tables import read_table, receipt_rows


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to the items in each category by cumulative revenue."""
    return items.item_abc_classes(receipt_rows(spark, data_dir))


def item_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold per dessert item by calendar month."""
    return items.item_month_matrix(receipt_rows(spark, data_dir))


def item_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak three-hour sales window for each dessert item."""
    return items.item_peak_hours(receipt_rows(spark, data_dir))


def item_purchase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dessert item's units per 1,000 receipts by location type."""
    return items.item_purchase_index(receipt_rows(spark, data_dir))


def item_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each dessert item's month, hour and buyer distributions against its category's."""
    return differences.item_difference_tests(receipt_rows(spark, data_dir))


def labelled_buyer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dessert sales by buyer segment, with Japanese labels for sex and age band."""
    return buyers.labelled_buyer_sales(receipt_rows(spark, data_dir))


def top_items_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per dessert category, sex and age band."""
    return buyers.top_items_by_segment(receipt_rows(spark, data_dir))


def segment_preference_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer segment's preference for a dessert item relative to its category."""
    return buyers.segment_preference_index(receipt_rows(spark, data_dir))


def category_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and receipts by category, location, sex and age band, with all subtotals."""
    return cube.category_sales_cube(receipt_rows(spark, data_dir))


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue on holidays and working days, per location and category."""
    return categories.holiday_uplift(receipt_rows(spark, data_dir))


def maker_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's quarterly revenue share and rank per category."""
    return categories.maker_share(receipt_rows(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year growth."""
    return categories.monthly_category_growth(receipt_rows(spark, data_dir))


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily units per category with a four-week baseline and flag spikes."""
    return categories.daily_sales_spikes(receipt_rows(spark, data_dir))


def item_launch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units for the first eight weeks after each product launch."""
    return products.item_launch_curves(receipt_rows(spark, data_dir))


def item_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sales gaps of a week or more for products that had been selling regularly."""
    return products.item_sales_gaps(receipt_rows(spark, data_dir))


def discounts_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each item's revenue into gross sales, markdowns, surcharges and returns."""
    return prices.discounts_and_returns(receipt_rows(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each returned line item to the latest matching sale, if any."""
    return prices.match_returns_to_sales(receipt_rows(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant-price periods for each barcode."""
    return prices.price_history(receipt_rows(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand per category."""
    return prices.price_elasticity(receipt_rows(spark, data_dir))


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily units during each temporary discount with the previous price period."""
    return prices.offer_uplift(receipt_rows(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly like-for-like price index per category."""
    return revenue.category_price_index(receipt_rows(spark, data_dir))


def yearly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly category growth into launches, discontinuations, volume and price."""
    return revenue.yearly_revenue_bridge(receipt_rows(spark, data_dir))


def resend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of corrected receipts on each category's monthly sales."""
    resends = read_table(spark, data_dir, "receipt_resends")
    return revenue.resend_restatement(receipt_rows(spark, data_dir), resends)


def weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipt counts and mean spend by location type, weekday and hour."""
    return traffic.weekly_traffic(receipt_rows(spark, data_dir))
