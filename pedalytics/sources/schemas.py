"""Declared schemas of the retail tables.

Files are always read with these schemas: no type is inferred, so a file whose
physical types drift fails loudly instead of silently changing a join key.
Money and quantities are ``decimal(18,2)``; business dates are ``date``; load
times are timestamps without time zone, except ``order_line`` whose load time
arrives as ``yyyy-MM-dd HH:mm:ss`` text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, B = StringType(), DateType(), TimestampNTZType(), BooleanType()

RETAIL_CUSTOMER = _struct(
    ("CustomerId", S), ("CustomerTypeId", S), ("CustomerRelationshipTypeId", S),
    ("DateOfBirth", D), ("CustomerEstablishedDate", D), ("IsActive", B),
    ("FirstName", S), ("LastName", S), ("Gender", S), ("PrimaryPhone", S),
    ("SecondaryPhone", S), ("PrimaryEmail", S), ("SecondaryEmail", S),
    ("CreatedBy", S), ("UpdatedBy", S), ("GoldLoadTimestamp", TS),
)

CUSTOMER_ACCOUNT = _struct(
    ("CustomerAccountId", S), ("ParentAccountId", S), ("CustomerAccountName", S),
    ("CustomerId", S), ("IsoCurrencyCode", S), ("UpdatedBy", S),
    ("GoldLoadTimestamp", TS),
)

PRODUCT_CATEGORY = _struct(
    ("CategoryID", LongType()), ("ParentCategoryId", S), ("CategoryName", S),
    ("CategoryDescription", S), ("BrandName", S), ("BrandLogoUrl", S),
    ("IsActive", B), ("GoldLoadTimestamp", TS),
)

PRODUCT = _struct(
    ("ProductID", LongType()), ("ProductName", S), ("ProductDescription", S),
    ("BrandName", S), ("ProductNumber", S), ("Color", S), ("ProductModel", S),
    ("ProductCategoryID", S), ("CategoryName", S), ("ListPrice", MONEY),
    ("StandardCost", MONEY), ("Weight", S), ("WeightUom", S), ("ProductStatus", S),
    ("CreatedDate", S), ("SellStartDate", S), ("SellEndDate", S),
    ("IsoCurrencyCode", S), ("UpdatedDate", S), ("CreatedBy", S), ("UpdatedBy", S),
    ("GoldLoadTimestamp", TS),
)

RETAIL_ORDER = _struct(
    ("OrderId", S), ("SalesChannelId", S), ("OrderNumber", S), ("CustomerId", S),
    ("CustomerAccountId", S), ("OrderDate", D), ("OrderStatus", S),
    ("SubTotal", MONEY), ("TaxAmount", MONEY), ("OrderTotal", MONEY),
    ("PaymentMethod", S), ("IsoCurrencyCode", S), ("CreatedBy", S),
    ("GoldLoadTimestamp", TS),
)

ORDER_LINE = _struct(
    ("OrderId", S), ("OrderLineNumber", IntegerType()), ("ProductId", S),
    ("Quantity", MONEY), ("UnitPrice", MONEY), ("LineTotal", MONEY),
    ("DiscountAmount", MONEY), ("TaxAmount", MONEY), ("GoldLoadTimestamp", S),
)

INVOICE = _struct(
    ("InvoiceId", S), ("InvoiceNumber", S), ("CustomerId", S), ("OrderId", S),
    ("InvoiceDate", D), ("DueDate", D), ("SubTotal", MONEY), ("TaxAmount", MONEY),
    ("TotalAmount", MONEY), ("InvoiceStatus", S), ("CreatedBy", S),
    ("GoldLoadTimestamp", TS),
)

PAYMENT = _struct(
    ("PaymentId", S), ("PaymentNumber", S), ("InvoiceId", S), ("OrderId", S),
    ("PaymentDate", D), ("PaymentAmount", MONEY), ("PaymentStatus", S),
    ("PaymentMethod", S), ("CreatedBy", S), ("GoldLoadTimestamp", TS),
)

REPORT_REQUEST = _struct(("request_id", S), ("received_at", TS), ("body", S))

CHAT_MESSAGE = _struct(
    ("MessageId", S), ("ConversationId", S), ("SentAt", TS), ("Role", S), ("Text", S),
)

MAIL_REQUEST = _struct(
    ("RequestId", S), ("RequestedAt", TS), ("EmailTo", S), ("EmailSubject", S),
    ("EmailBodyContent", S), ("ConversationId", S), ("ContentType", S),
)

MARKETING_EVENT = _struct(
    ("EventId", S), ("Topic", S), ("Title", S), ("EventDate", D),
    ("Relevance", DoubleType()),
)

#: Table name -> declared schema. The first eight are the order database,
#: the rest are request and message tables.
SCHEMAS: dict[str, StructType] = {
    "retail_customer": RETAIL_CUSTOMER,
    "customer_account": CUSTOMER_ACCOUNT,
    "product_category": PRODUCT_CATEGORY,
    "product": PRODUCT,
    "retail_order": RETAIL_ORDER,
    "order_line": ORDER_LINE,
    "invoice": INVOICE,
    "payment": PAYMENT,
    "report_request": REPORT_REQUEST,
    "chat_message": CHAT_MESSAGE,
    "mail_request": MAIL_REQUEST,
    "marketing_event": MARKETING_EVENT,
}

ORDER_DATABASE_TABLES = (
    "retail_customer", "customer_account", "product_category", "product",
    "retail_order", "order_line", "invoice", "payment",
)
