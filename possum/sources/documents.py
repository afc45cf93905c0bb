"""Declared schemas of the JSON texts inside a check change row.

Every scalar leaf is a string: the POS sends amounts and ids as numbers on some
checks and as quoted numbers on others, and a string field receives both as
text, to be cast once by possum.functions.values.  Objects carry a
`_corrupt_record` field so that one parse also tells whether the text was
valid JSON.  Only leaves that a fact uses are declared, as each costs time to
parse and to store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
CORRUPT = "_corrupt_record"


def _struct(*names, **nested) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


def _array(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t)


DISCOUNT = _struct(
    "id", "standardDiscountId", "type", "value", "appliedValue", "status", "application",
    "reason", "receiptName", "addedAt",
    "adddedByEmployeeId", "addedByEmployeeId", "approvedByEmployeeId")

FEE_TAX = _struct("taxRateId", "taxRateName", "isTaxIncluded", "percent", "basis",
                  "appliedValue", "tax")

SURCHARGE = _struct(
    "id", "surchargeId", "type", "status", "isGratuity", "isTaxable", "isAutoApplied",
    "printOnReceip", "printOnReceipt", "quantity", "value", "appliedValue",
    taxes=_array(FEE_TAX))

INFO = _struct(
    "fiscalDate", "orgId", "shiftId", "revenueCenterId", "revenueCenterName",
    "tableName", "partySize", CORRUPT,
    discounts=_array(DISCOUNT), surcharges=_array(SURCHARGE))

BALANCE = _struct(
    "gross", "net", "tax", "inclusiveTax", "discount", "discountCheck", "discountItem",
    "surcharge", "fees", "gratuities", "giftcards", "tip", "total", "paid", "unpaid", CORRUPT)

MENU_ITEM = _struct("menuItemId", "menuItemNameId", "name", "price")
MODIFIER = _struct("groupId", "groupName", "name", "type", "price")
ITEM_TAX = _struct("taxRateId", "taxRateName", "isTaxIncluded", "percent", "taxBasis", "tax")

ITEM = _struct(
    "id", "status", "statusReasonId", "statusReason", "quantity",
    "reportQuantity", "basePrice", "appliedAmount", "gross", "net", "tax", "inclusiveTax",
    "discount", "discountCheck", "discountItem", "total",
    menuItem=MENU_ITEM, modifiers=_array(MODIFIER), taxes=_array(ITEM_TAX),
    discounts=_array(DISCOUNT))
ITEMS = _array(ITEM)

REFUND = _struct("ccTransactionId", "refundAmount", "refundedAt", "sessionMoniker")
PAYMENT = _struct(
    "id", "employeeId", "paymentMethodId", "paymentType", "paymentStatus", "paidAt", "tip",
    "amountAppliedToCheck", "change", "total",
    ccData=_struct("transactionID", "batchNumber", "cardBrand"),
    refunds=_array(REFUND))
PAYMENTS = _array(PAYMENT)

ACTIVITY = _struct(
    "type", "performedAt", "updatedUuid", "info",
    actor=_struct("performedByEmployeeId", "approvedByEmployeeId"))
ACTIVITIES = _array(ACTIVITY)

GIFT_CARD = _struct("id", "account", "merchantId", "isReload", "status", "amount")
GIFT_CARDS = _array(GIFT_CARD)

METHOD_SETTINGS = _struct("merchantId", CORRUPT)

# Card-processor response: an envelope whose `body` is JSON text again.
RESPONSE_ENVELOPE = _struct("status", "body", CORRUPT)
RESPONSE_BODY = _struct("ResponseCode", "AuthCode", "EntryMode", "CardType",
                        "TransactionTime", "MaskedPan", "Amount", CORRUPT)

_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_object(col, schema: T.StructType) -> Column:
    """Parse JSON object text; NULL when the text is missing or not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, schema, _OPTS)
    return F.when(parsed.isNotNull() & parsed[CORRUPT].isNull(), parsed)


def parse_array(col, schema: T.ArrayType) -> Column:
    """Parse JSON array text; NULL when missing, invalid or the not-modified marker."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema)
