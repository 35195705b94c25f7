"""Readers for the account tables, with declared column roles and types.

Every reader selects only the columns it needs, so Parquet scans read just
those columns, and casts them to the types the jobs rely on. A missing column
or a stored type that cannot be read as the declared one fails at once with a
message that names the role.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmkit.session import table_path

# Declared type of each account-summary role.
ACCOUNT_ROLES: dict[str, T.DataType] = {
    "account_id": T.LongType(),
    "last_date": T.DateType(),
    "num_tickets": T.LongType(),
    "amount": T.DecimalType(28, 2),
}

# Stored column for each role in the account_totals layout.
ACCOUNT_TOTALS_COLUMNS: dict[str, str] = {
    "account_id": "account_id",
    "last_date": "last_date",
    "num_tickets": "num_tickets",
    "amount": "amount",
}

SCORE_COLUMNS = ("r_score", "f_score", "m_score")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.DecimalType,)


def _readable(source: T.DataType, target: T.DataType) -> bool:
    """Whether a stored type can be read as the declared type without loss."""
    if isinstance(target, T.LongType):
        if isinstance(source, T.DecimalType):
            return source.scale == 0 and source.precision <= 18
        return isinstance(source, _INTEGRAL)
    if isinstance(target, T.IntegerType):
        return isinstance(source, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(target, T.DateType):
        # Text dates are read as YYYY-MM-DD.
        return isinstance(source, (T.DateType, T.TimestampType, T.TimestampNTZType,
                                   T.StringType))
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.DecimalType):
            return (source.scale <= target.scale
                    and source.precision - source.scale <= target.precision - target.scale)
        return isinstance(source, _INTEGRAL)
    if isinstance(target, (T.TimestampType, T.StringType, T.BooleanType)):
        return type(source) is type(target)
    return source == target


def bind_columns(df: DataFrame, columns: Mapping[str, str],
                 roles: Mapping[str, T.DataType] = ACCOUNT_ROLES,
                 table: str = "input") -> DataFrame:
    """Rename stored columns to their roles and cast them to declared types.

    ``columns`` maps role -> stored column name. The result has the roles as
    columns, in the order of ``roles``.
    """
    fields = {f.name.lower(): f for f in df.schema.fields}
    exprs: list[Column] = []
    for role, target in roles.items():
        stored = columns.get(role)
        if stored is None:
            raise ValueError(f"{table}: no column is mapped to role '{role}'")
        field = fields.get(stored.lower())
        if field is None:
            raise ValueError(
                f"{table}: column '{stored}' for role '{role}' is missing; "
                f"stored columns are {[f.name for f in df.schema.fields]}")
        if not _readable(field.dataType, target):
            raise TypeError(
                f"{table}: column '{stored}' for role '{role}' is "
                f"{field.dataType.simpleString()}, which cannot be read as "
                f"{target.simpleString()}")
        col = F.col(field.name)
        if isinstance(target, T.DateType) and not isinstance(field.dataType, T.DateType):
            col = F.to_date(col)
        exprs.append(col.cast(target).alias(role))
    return df.select(*exprs)


def read_accounts_table(spark: SparkSession, path: str,
                        columns: Mapping[str, str] = ACCOUNT_TOTALS_COLUMNS,
                        amount_type: T.DecimalType = T.DecimalType(28, 2)) -> DataFrame:
    """Scan the key, date, ticket count and amount of every summary row.

    One row per stored row: repeated rows, repeated keys and nulls all stay.
    """
    roles = dict(ACCOUNT_ROLES)
    roles["amount"] = amount_type
    return bind_columns(spark.read.parquet(path), columns, roles, table=path)


def read_account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """account_totals bound to the four roles, amount as decimal(18,2)."""
    return read_accounts_table(spark, table_path(base_dir, "account_totals"),
                               amount_type=T.DecimalType(18, 2))


def read_account_totals_with_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """account_totals with its stored scores, in the stored layout."""
    roles = dict(ACCOUNT_ROLES)
    roles["amount"] = T.DecimalType(18, 2)
    for name in SCORE_COLUMNS:
        roles[name] = T.IntegerType()
    columns = dict(ACCOUNT_TOTALS_COLUMNS)
    columns.update({name: name for name in SCORE_COLUMNS})
    path = table_path(base_dir, "account_totals")
    return bind_columns(spark.read.parquet(path), columns, roles, table=path)


TICKET_ROLES: dict[str, T.DataType] = {
    "ticket_id": T.LongType(),
    "account_id": T.LongType(),
    "ticket_ts": T.TimestampType(),
    "loaded_at": T.TimestampType(),
    "amount": T.DecimalType(18, 2),
    "channel": T.StringType(),
    "note": T.StringType(),
}


def read_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw payment tickets with their declared types."""
    path = table_path(base_dir, "tickets")
    return bind_columns(spark.read.parquet(path), {k: k for k in TICKET_ROLES},
                        TICKET_ROLES, table=path)


PROFILE_ROLES: dict[str, T.DataType] = {
    "id": T.StringType(),
    "account_id": T.LongType(),
    "product": T.StringType(),
    "status": T.StringType(),
    "branch": T.StringType(),
    "opened_on": T.DateType(),
    "updated_at": T.TimestampType(),
}


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account profiles keyed by their text id."""
    path = table_path(base_dir, "accounts")
    return bind_columns(spark.read.parquet(path), {k: k for k in PROFILE_ROLES},
                        PROFILE_ROLES, table=path)


REQUEST_ROLES: dict[str, T.DataType] = {
    "request_id": T.LongType(),
    "requested_at": T.TimestampType(),
    "id_user": T.StringType(),
}


def read_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile lookup requests with the id exactly as typed."""
    path = table_path(base_dir, "lookup_requests")
    return bind_columns(spark.read.parquet(path), {k: k for k in REQUEST_ROLES},
                        REQUEST_ROLES, table=path)


CUT_POINT_ROLES: dict[str, T.DataType] = {
    "model_id": T.LongType(),
    "dimension": T.StringType(),
    "score": T.IntegerType(),
    "upper_limit": T.DecimalType(28, 2),
    "fitted_at": T.TimestampType(),
}


def read_cut_points(spark: SparkSession, path: str) -> DataFrame:
    """Saved score limits, one row per model, dimension and score."""
    return bind_columns(spark.read.parquet(path), {k: k for k in CUT_POINT_ROLES},
                        CUT_POINT_ROLES, table=path).distinct()
