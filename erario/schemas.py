"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)
AMOUNT_SUM = DecimalType(28, 2)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


LEDGER = StructType(
    _fields(
        entity=StringType(),
        entity_code=LongType(),
        state=StringType(),
        population=LongType(),
        stage=StringType(),
        account=StringType(),
        account_id=StringType(),
        amount=AMOUNT,
        year=IntegerType(),
    )
)
CLASSIFIED_LEDGER = StructType(LEDGER.fields + _fields(account_kind=StringType()))
FILINGS = StructType(
    _fields(
        filing_id=LongType(),
        line_no=LongType(),
        filed_at=TimestampType(),
        received_at=TimestampType(),
    )
    + LEDGER.fields
)
FILE_TREE = StructType(
    _fields(file_path=StringType(), modified_at=TimestampType(), content=BinaryType())
)
MUNICIPALITIES = StructType(
    _fields(entity_code=LongType(), entity=StringType(), state=StringType())
)
BUDGET_FUNCTIONS = StructType(
    _fields(function_code=StringType(), function_name=StringType())
)
PRICE_INDEX = StructType(_fields(year=LongType(), index=DecimalType(12, 4)))
