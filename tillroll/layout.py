"""The receipt record schema and the default value lists for reports."""

# Each record is one receipt line item, with these comma-separated fields in this order.
FIELDS = (
    "store_location",
    "receipt_id",
    "sale_year",
    "sale_month",
    "sale_day",
    "weekday",
    "is_holiday",
    "sale_hour",
    "sale_minute",
    "sale_second",
    "buyer_sex",
    "buyer_age",
    "item_name",
    "jan_code",
    "unit_price",
    "item_count",
    "line_price",
    "maker",
    "category_code",
    "category",
)
FIELD_COUNT = len(FIELDS)

# Dessert categories included in reports by default.
DESSERT_CATEGORIES = (
    "チルドムース",
    "フルーツ入りヨーグルト",
    "チルドプリン",
    "ドリンクヨーグルト",
    "半生ケーキ",
    "常温ゼリー",
    "チョコレート菓子",
)

# Buyer flags as entered at the till: male, female; child, youth, adult, older adult.
SEX_LABELS = {"1": "男性", "2": "女性"}
AGE_LABELS = {"1": "子供", "2": "若者", "3": "大人", "4": "実年"}
SEX_FLAGS = tuple(SEX_LABELS)
AGE_FLAGS = tuple(AGE_LABELS)
