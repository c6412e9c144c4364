"""Declared layouts: the staging lines, the star and the side inputs.

Staging columns keep the order of the upstream CSV, since raw files are bound
by position. Every staging column is nullable except where the source
promises otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

_TEXT = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_BYTE = T.ByteType()
_MONEY = T.DecimalType(12, 2)

# The 53 staging columns, in file order, with their types.
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    ("Type", _TEXT),
    ("DaysForShippingReal", _INT),
    ("DaysForShipmentScheduled", _INT),
    ("BenefitPerOrder", _MONEY),
    ("SalesPerCustomer", _MONEY),
    ("DeliveryStatus", _TEXT),
    ("LateDeliveryRisk", _BYTE),
    ("CategoryId", _INT),
    ("CategoryName", _TEXT),
    ("CustomerCity", _TEXT),
    ("CustomerCountry", _TEXT),
    ("CustomerEmail", _TEXT),
    ("CustomerFname", _TEXT),
    ("CustomerId", _LONG),
    ("CustomerLname", _TEXT),
    ("CustomerPassword", _TEXT),
    ("CustomerSegment", _TEXT),
    ("CustomerState", _TEXT),
    ("CustomerStreet", _TEXT),
    ("CustomerZipcode", _TEXT),
    ("DepartmentId", _INT),
    ("DepartmentName", _TEXT),
    ("Latitude", T.DecimalType(9, 6)),
    ("Longitude", T.DecimalType(9, 6)),
    ("Market", _TEXT),
    ("OrderCity", _TEXT),
    ("OrderCountry", _TEXT),
    ("OrderCustomerId", _LONG),
    ("OrderDate", _TEXT),
    ("OrderId", _LONG),
    ("OrderItemCardprodId", _LONG),
    ("OrderItemDiscount", _MONEY),
    ("OrderItemDiscountRate", T.DecimalType(6, 4)),
    ("OrderItemId", _LONG),
    ("OrderItemProductPrice", _MONEY),
    ("OrderItemProfitRatio", T.DecimalType(8, 4)),
    ("OrderItemQuantity", _INT),
    ("Sales", _MONEY),
    ("OrderItemTotal", _MONEY),
    ("OrderProfitPerOrder", _MONEY),
    ("OrderRegion", _TEXT),
    ("OrderState", _TEXT),
    ("OrderStatus", _TEXT),
    ("OrderZipcode", _TEXT),
    ("ProductCardId", _LONG),
    ("ProductCategoryId", _INT),
    ("ProductDescription", _TEXT),
    ("ProductImage", _TEXT),
    ("ProductName", _TEXT),
    ("ProductPrice", _MONEY),
    ("ProductStatus", _BYTE),
    ("ShippingDate", _TEXT),
    ("ShippingMode", _TEXT),
]

STAGING_NAMES = [name for name, _ in STAGING_FIELDS]

# Extract bookkeeping that travels with each staged line.
EXTRACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("extract_file", _TEXT),
    ("extracted_at", T.TimestampType()),
]


def _struct(fields, required=()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


STAGING_SCHEMA = _struct(STAGING_FIELDS)
ORDER_LINES_SCHEMA = _struct(STAGING_FIELDS + EXTRACT_FIELDS)

LINE_LOGISTICS_SCHEMA = _struct([
    ("OrderItemId", _LONG), ("SupplierId", _LONG), ("ShippingCost", _MONEY),
    ("Carrier", _TEXT), ("RecordedAt", T.TimestampType()),
])
STOCK_LEVELS_SCHEMA = _struct([
    ("ProductCardId", _LONG), ("WarehouseCode", _TEXT), ("OnHand", _INT),
    ("ReorderPoint", _INT), ("CountedAt", T.TimestampType()),
])
SUPPLY_PARTNERS_SCHEMA = _struct([
    ("SupplierId", _LONG), ("PartnerName", _TEXT), ("Country", _TEXT),
    ("Tier", _TEXT), ("OnboardedAt", T.TimestampType()),
])
ORDER_CSV_SCHEMA = _struct([
    ("extract_file", _TEXT), ("line_no", _LONG), ("raw", T.BinaryType()),
])
EVENTS_SCHEMA = _struct([
    ("event_id", _LONG), ("ts", T.TimestampType()), ("user_id", _LONG),
    ("event_type", _TEXT), ("value", T.DoubleType()), ("props", _TEXT),
])

# Declared widths (characters) of the staging text columns; any text column
# not listed is 100 wide.
TEXT_WIDTHS = {
    "Type": 20,
    "CustomerZipcode": 20, "OrderZipcode": 20,
    "DeliveryStatus": 30, "CustomerSegment": 30, "OrderDate": 30,
    "OrderStatus": 30, "ShippingDate": 30, "ShippingMode": 30,
    "Market": 50, "OrderRegion": 50, "OrderState": 50, "CustomerState": 50,
    "CustomerStreet": 150,
    "ProductName": 200,
    "ProductImage": 300,
    "ProductDescription": 500,
}
DEFAULT_TEXT_WIDTH = 100

# Order geography, from market down to city.
GEO_COLUMNS = ["Market", "OrderRegion", "OrderCountry", "OrderState", "OrderCity"]
GEO_LEVELS = ["market", "region", "country", "state", "city"]

# Text columns whose spellings are merged when they differ only in case or
# accents.
CANONICAL_COLUMNS = GEO_COLUMNS + [
    "ShippingMode", "DeliveryStatus", "CategoryName", "DepartmentName",
]

CUSTOMER_ATTRIBUTES = [
    "CustomerFname", "CustomerLname", "CustomerSegment", "CustomerCity",
    "CustomerState", "CustomerCountry", "CustomerZipcode",
]
PRODUCT_ATTRIBUTES = [
    "ProductName", "ProductPrice", "ProductStatus", "CategoryId",
    "CategoryName", "DepartmentId", "DepartmentName",
]

# The warehouse calendar: order and ship dates outside it do not load.
CALENDAR_START = _dt.date(2015, 1, 1)
CALENDAR_END = _dt.date(2018, 2, 28)

# Measures copied from staging into the fact, after the keys.
FACT_COLUMNS = [
    "OrderItemId", "OrderId", "OrderDateKey", "ShipDateKey", "CustomerId",
    "ProductCardId", "RegionKey", "ShippingModeKey", "OrderStatus",
    "PaymentType", "DaysForShippingReal", "DaysForShipmentScheduled",
    "DeliveryDays", "IsLateDelivery", "DeliveryStatus", "Sales",
    "OrderItemTotal", "OrderProfitPerOrder", "OrderItemProfitRatio",
    "OrderItemDiscount", "OrderItemDiscountRate", "OrderItemQuantity",
    "OrderItemProductPrice", "SalesPerCustomer",
]

# Reasons a latest line version stays out of the fact, in the order they are
# checked.
REJECT_REASONS = ["customer", "product", "mode", "geography", "order_date",
                  "ship_date", "calendar"]
