"""Column names shared across modules."""

MONTH = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
CELL_KEY = (MONTH, SHOP, ITEM)

PRICE = "item_price"
UNITS = "item_cnt_day"
REVENUE = "revenue"
SALE_DATE = "sale_date"
RECEIVED_AT = "received_at"
SALES_NUMERIC_COLUMNS = (MONTH, SHOP, ITEM, PRICE, UNITS)

NET_UNITS = "net_units"
SALES_ROWS = "sales_rows"
PRICE_SUM = "price_sum"
REVENUE_SUM = "revenue_sum"
TURNOVER = "turnover"

TARGET = "item_cnt_month"
SCORE_ID = "score_id"
ROW_KEY = (*CELL_KEY, SCORE_ID)

CITY = "city_code"
CATEGORY = "item_category_id"
TYPE = "type_code"
SUBTYPE = "subtype_code"
CODE_COLUMNS = (CITY, CATEGORY, TYPE, SUBTYPE)

# Categorical code columns, grouped by the key that determines them.
CODE_COLUMNS_BY_KEY = {SHOP: (CITY,), ITEM: (CATEGORY, TYPE, SUBTYPE)}
