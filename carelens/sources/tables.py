"""Declared schemas of the source tables and a lazy holder that reads them.

Sources are always read with these schemas, never inferred, so a drifted file
fails fast instead of silently changing a report. Dates stored as text in the
clinical system (``order_log.order_date``) stay text here and are parsed once by
:func:`carelens.functions.rules.order_day`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import as_timestamp, is_folder, path_exists


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS, B = T.TimestampNTZType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    # clinical-system staging
    "order_log": _schema(
        ("order_number", L), ("patient_id", L), ("facility_id", L), ("order_name", S),
        ("order_type", S), ("provider_name", S), ("order_date", S)),
    "patient": _schema(
        ("patient_id", L), ("mrn", S), ("first_name", S), ("last_name", S),
        ("preferred_phone_number", S), ("preferred_phone", S), ("ok_to_leave_detailed_message", S),
        ("dob", D), ("ssn", S), ("source_system_key", I)),
    "facility": _schema(
        ("facility_id", L), ("name", S), ("facility_state", S), ("address1", S), ("city", S),
        ("zip_code", S)),
    # billing warehouse
    "claim_txn": _schema(
        ("txn_id", L), ("claim_id", S), ("patient_key", L), ("location_key", L), ("provider_key", L),
        ("procedure_key", L), ("service_date", D), ("posted_at", TS), ("line_status", S),
        ("denial_reason", S), ("denial_category", S), ("amount", T.DecimalType(20, 2))),
    "appointment": _schema(
        ("appointment_id", L), ("patient_key", L), ("location_key", L), ("provider_name", S),
        ("appt_date", D), ("encounter_type", S), ("encounter_type_name", S), ("appt_status", S),
        ("status_category", S), ("cancel_reason_key", I)),
    "dim_patient": _schema(
        ("patient_key", L), ("person_id", L), ("source_system_key", I), ("source_system", S),
        ("patient_number", S), ("patient_name", S), ("first_name", S), ("last_name", S), ("dob", D),
        ("ssn", S), ("is_deceased", S), ("is_discharged", S), ("discharge_reason", S)),
    "patient_phone": _schema(("patient_key", L), ("phone_number", S)),
    "dim_location": _schema(
        ("location_key", L), ("facility", S), ("state", S), ("city", S), ("zip", S), ("region", S),
        ("company", S), ("practice", S), ("region_active", I), ("practice_active", I)),
    "dim_procedure": _schema(
        ("procedure_key", L), ("procedure_code", S), ("procedure_description", S)),
    # integration tables
    "patient_xwalk": _schema(
        ("source_patient_id", S), ("source_mrn", S), ("billing_patient_id", L), ("billing_mrn", S),
        ("match_method", S), ("match_confidence", T.DecimalType(3, 2)), ("source_system", S),
        ("active", B), ("last_updated", TS)),
    "facility_xwalk": _schema(
        ("source_facility_id", S), ("source_name", S), ("billing_facility_id", L), ("billing_name", S),
        ("state", S), ("active", B)),
    "staged_orders": _schema(
        ("order_id", S), ("patient_id", S), ("mrn", S), ("facility_id", S), ("provider_id", S),
        ("order_type", S), ("category", S), ("code", S), ("order_date", TS), ("order_status", S),
        ("quantity", I), ("rental_or_purchase", S), ("vendor_id", S), ("authorization_status", S),
        ("authorization_date", TS), ("expected_delivery_date", TS), ("actual_delivery_date", TS),
        ("load_date", TS)),
    "code_ref": _schema(
        ("code", S), ("description", S), ("category", S), ("include_in_analysis", B),
        ("effective_date", D), ("expiration_date", D)),
}

# Values of columns that newly written rows don't name; LOADED is the moment of the write. Other columns get NULL.
LOADED = object()
DEFAULTS = {
    "patient_xwalk": {"active": True, "last_updated": LOADED},
    "facility_xwalk": {"active": True},
    "staged_orders": {"load_date": LOADED},
    "code_ref": {"include_in_analysis": True},
}


def new_rows(rows: DataFrame, name: str, loaded_at) -> DataFrame:
    """``rows`` in the declared form of a table; columns that they lack get their defaults.

    A column that is there keeps its nulls. One that the table doesn't know is an error.
    """
    unknown = set(rows.columns) - set(SCHEMAS[name].fieldNames())
    if unknown:
        raise ValueError(f"{name} has no columns {sorted(unknown)}")

    def value(field: T.StructField):
        if field.name in rows.columns:
            return F.col(field.name)
        default = DEFAULTS.get(name, {}).get(field.name)
        return F.lit(as_timestamp(loaded_at).isoformat(sep=" ") if default is LOADED else default)

    return rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    ``source_dir`` is a folder of Parquet tables, or ``catalog:<database>``
    (``catalog:`` alone for the current database and temporary views) to read
    tables registered in the Spark catalog; catalog tables are cast to the
    declared schema so every job sees the same types.
    """
    if source_dir.startswith("catalog:"):
        database = source_dir[len("catalog:"):]
        df = spark.table(f"{database}.{name}" if database else name)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str, files_per_batch: int,
                 feed_dir: str | None = None) -> DataFrame:
    """Stream of the table that :func:`read_table` reads, stored as one file or as a folder of part files.

    ``feed_dir`` names another folder of files with the same columns. A table
    that does not exist is an error.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if not feed_dir and source_dir.startswith("catalog:"):
        database = source_dir[len("catalog:"):]
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch).table(
            f"{database}.{name}" if database else name)
    path = feed_dir or table_path(source_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no feed at {path}")
    if not is_folder(spark, path):
        # a stream watches folders, so a single file is picked out of its own
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


class Warehouse:
    """Lazy access to every source table of one extract.

    ``Warehouse(spark, path).claim_txn`` reads ``path/claim_txn.parquet`` with
    its declared schema (or the catalog table, for ``catalog:<database>``).
    Frames are created on first use and reused.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
