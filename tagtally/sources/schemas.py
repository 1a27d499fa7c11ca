"""The data model: table schemas, keys and relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()
_ADJUSTMENT = DecimalType(7, 3)
_VARIATION = DecimalType(5, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "expansion": _build_schema(
        id=_STRING,
        pooled_expansion_id=_STRING,
        run_year=_INT,
        fishery_id=_STRING,
        species_id=_STRING,
        run_code=_INT,
        time_period_number=_INT,
        time_period_type_code=_INT,
        expansion_location_code=_STRING,
        maturity_code=_INT,
        sampled_mark_id=_STRING,
        category_code=_INT,
        detect_method_code=_STRING,
        sampled_length_range_number=_INT,
        expansion_level_number=_INT,
        selective_fishery_type_code=_STRING,
        sample_agency_code=_STRING,
        catch_count=_LONG,
        catch_coefficient_of_variation_qty=_VARIATION,
        tag_checked_count=_LONG,
        mark_checked_count=_LONG,
        snout_count=_LONG,
        awareness_qty=DecimalType(4, 3),
        expansion_factor_qty=DecimalType(6, 2),
        expansion_factor_coefficient_of_variation_qty=_VARIATION,
        pooled_data_indicator=_BOOLEAN,
        data_completeness_code=_INT,
        sample_pst_indicator=_BOOLEAN,
        sample_pst_datetime=_TIMESTAMP,
        comment_txt=_STRING,
    ),
    "recovery_fish": _build_schema(
        recovery_id=_LONG,
        expansion_id=_STRING,
        result_type_code=_LONG,
        external_mark_id=_STRING,
        tag_code=_STRING,
        fork_length_cm=_INT,
        sex_code=_STRING,
        recovery_date=DateType(),
        create_datetime=_TIMESTAMP,
        comment_txt=_STRING,
    ),
    "expansion_result": _build_schema(
        expansion_id=_STRING, result_type_code=_LONG, recovery_count=_LONG
    ),
    "checked_tag": _build_schema(id=_STRING, expansion_id=_STRING, detected_code=_INT),
    "checked_mark": _build_schema(
        id=_STRING,
        checked_tag_id=_STRING,
        adipose_clip_status_code=_INT,
        fish_count=_LONG,
        create_datetime=_TIMESTAMP,
        create_user=_STRING,
        modify_datetime=_TIMESTAMP,
        modify_user=_STRING,
    ),
    "pooled_expansion": _build_schema(
        id=_STRING,
        period_begin_number=_INT,
        period_end_number=_INT,
        pooled_catch_count=_LONG,
        pooled_catch_coefficient_of_variation_qty=_VARIATION,
        pooled_tag_checked_count=_LONG,
    ),
    "expansion_adjustment": _build_schema(
        id=_STRING,
        expansion_id=_STRING,
        result_type_code=_LONG,
        adjustment_qty=_ADJUSTMENT,
    ),
    "pooled_adjustment": _build_schema(
        id=_STRING,
        pooled_expansion_id=_STRING,
        result_type_code=_LONG,
        adjustment_qty=_ADJUSTMENT,
    ),
    "fishery_lut": _build_schema(id=_STRING, code=_STRING, description=_STRING),
    "species_lut": _build_schema(id=_STRING, code=_STRING, description=_STRING),
    "result_type_lut": _build_schema(code=_LONG, description=_STRING),
    "mark_lut": _build_schema(id=_STRING, code=_STRING, description=_STRING),
}

MARK_HISTORY = _build_schema(
    checked_mark_id=_STRING,
    **{
        field.name: field.dataType
        for field in SCHEMAS["checked_mark"]
        if field.name != "id"
    },
    cause=_STRING,
    create_history_datetime=_TIMESTAMP,
)

# Sport fisheries can also be stored in separate tables with numeric IDs.
SPORT_SCHEMAS = {
    "sport_expansion": _build_schema(
        id=_LONG,
        pooled_expansion_id=_LONG,
        run_year=_INT,
        fishery_id=_STRING,
        species_id=_STRING,
        time_period_number=_INT,
        time_period_type_code=_INT,
        expansion_location_code=_STRING,
        category_code=_INT,
        catch_count=_LONG,
        tag_checked_count=_LONG,
        awareness_qty=DecimalType(4, 3),
        expansion_factor_qty=DecimalType(6, 2),
        pooled_data_indicator=_BOOLEAN,
    ),
    "sport_result": _build_schema(
        expansion_id=_LONG, result_type_code=_LONG, recovery_count=_LONG
    ),
    "sport_adjustment": _build_schema(
        id=_LONG, expansion_id=_LONG, result_type_code=_LONG, adjustment_qty=_ADJUSTMENT
    ),
}

ALL_SCHEMAS = SCHEMAS | SPORT_SCHEMAS | {"checked_mark_history": MARK_HISTORY}

LOOKUPS = ("fishery_lut", "species_lut", "result_type_lut", "mark_lut")

# Updatable columns of each table that a run modifies. Parent tables precede their children.
UPDATED_COLUMNS = {
    "pooled_expansion": (
        "period_begin_number",
        "period_end_number",
        "pooled_catch_count",
        "pooled_catch_coefficient_of_variation_qty",
        "pooled_tag_checked_count",
    ),
    "expansion": ("snout_count", "expansion_factor_qty"),
    "expansion_result": ("recovery_count",),
    "checked_tag": (),
    "checked_mark": ("fish_count",),
    "pooled_adjustment": ("adjustment_qty",),
    "expansion_adjustment": ("adjustment_qty",),
}

# Merge key (parent ID, code) of each merged table. It should be unique within the table.
MERGE_KEYS = {
    "expansion_result": ("expansion_id", "result_type_code"),
    "checked_tag": ("expansion_id", "detected_code"),
    "checked_mark": ("checked_tag_id", "adipose_clip_status_code"),
    "expansion_adjustment": ("expansion_id", "result_type_code"),
    "pooled_adjustment": ("pooled_expansion_id", "result_type_code"),
}

# The pool ID column of each pool table.
POOL_JOIN_KEYS = {"pooled_expansion": "id", "pooled_adjustment": "pooled_expansion_id"}

# Parent table -> (foreign key column, child tables).
TABLE_RELATIONSHIPS = {
    "expansion": (
        "expansion_id",
        ("recovery_fish", "expansion_result", "checked_tag", "expansion_adjustment"),
    ),
    "pooled_expansion": ("pooled_expansion_id", ("expansion", "pooled_adjustment")),
    "checked_tag": ("checked_tag_id", ("checked_mark",)),
    "mark_lut": ("external_mark_id", ("recovery_fish",)),
    "fishery_lut": ("fishery_id", ("expansion",)),
    "species_lut": ("species_id", ("expansion",)),
}


def extend_schema(table: str, **columns: DataType) -> StructType:
    """Return the table's schema with ``columns`` appended."""
    return StructType([*ALL_SCHEMAS[table], *_build_schema(**columns)])


def with_run_year(table: str) -> StructType:
    """Return the table's schema, adding the ``run_year`` partition column if it is missing."""
    schema = ALL_SCHEMAS[table]
    return schema if "run_year" in schema.names else extend_schema(table, run_year=_INT)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(schema).limit(0)


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if any declared column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in ALL_SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"table {table}: {'; '.join(mismatches)}")
