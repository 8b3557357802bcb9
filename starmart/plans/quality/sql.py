"""DuckDB SQL equivalents of the data quality jobs, written against the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from starmart.model.schema import Field, Table
from starmart.model.source_tables import CUSTOMERS, ORDER_ITEMS, SOURCE_TABLES


def build_profile_sql(columns_by_table: Mapping[str, Iterable[str]]) -> str:
    """Build SQL that profiles the given columns of each table."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value FROM {table}"""
        for table, columns in columns_by_table.items()
        for column in columns
    )


def build_audit_sql(tables: Sequence[Table]) -> str:
    """Build SQL that counts the violations of every constraint on the tables."""
    primary_keys = {table.name: table.key for table in tables}

    def build_violation_predicates(table: Table, field: Field) -> dict[str, str | None]:
        name = field.name
        is_duplicate = f"{name} IN (SELECT {name} FROM {table.name} GROUP BY 1 HAVING count(*) > 1)"
        is_orphan = f"NOT EXISTS (FROM {field.parent} p WHERE p.{primary_keys.get(field.parent)} = t.{name})"
        return {
            "required": f"{name} IS NULL" if field.required else None,
            "length": (
                f"strlen({name}) > {field.max_bytes}" if field.max_bytes else None
            ),
            "range": _out_of_range_sql(field, name),
            "domain": _out_of_domain_sql(field, name),
            "primary_key": is_duplicate if name == table.key else None,
            "unique": is_duplicate if field.unique else None,
            "foreign_key": (
                f"{name} IS NOT NULL AND {is_orphan}" if field.parent else None
            ),
        }

    return "\nUNION ALL\n".join(
        f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
       '{rule}' AS rule_name, (SELECT count(*) FROM {table.name}) AS row_count,
       count(*) AS violations, min({table.key})::BIGINT AS first_id
FROM {table.name} t WHERE {predicate}"""
        for table in tables
        for field in table.fields
        for rule, predicate in build_violation_predicates(table, field).items()
        if predicate
    )


def _out_of_range_sql(field: Field, value: str) -> str | None:
    bounds = {"<=": field.above, "<": field.at_least, ">": field.at_most}
    conditions = [
        f"{value} {op} {bound}" for op, bound in bounds.items() if bound is not None
    ]
    return f"({' OR '.join(conditions)})" if conditions else None


def _out_of_domain_sql(field: Field, value: str) -> str | None:
    return f"{value} NOT IN {field.allowed}" if field.allowed else None


def _get_format_regex(field: Field) -> str:
    type_name = field.type.typeName()
    if type_name == "date":
        return "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return r"-?[0-9]+(\.[0-9]+)?" if type_name == "decimal" else "-?[0-9]+"


def _cast_sql(field: Field, raw: str) -> str:
    if field.max_bytes:
        return f"if(strlen({raw}) BETWEEN 1 AND {field.max_bytes}, {raw}, NULL)"
    is_well_formed = f"regexp_full_match({raw}, '{_get_format_regex(field)}')"
    if field.type.typeName() == "date":
        is_well_formed += f" AND {raw} >= '0001'"
    return f"if({is_well_formed}, TRY_CAST({raw} AS {field.type.simpleString()}), NULL)"


def _cell_sql(table: Table, position: int, field: Field) -> str:
    value = _cast_sql(field, "raw_value")
    type_name = field.type.typeName()
    reason = {"string": "'too_long'", "date": "'malformed'"}.get(
        type_name,
        f"if(regexp_full_match(raw_value, '{_get_format_regex(field)}'), 'overflow', 'malformed')",
    )
    return f"""
    SELECT r.intake_id, target_table, '{field.name}' AS column_name, {position} AS position,
           raw_value, m.name IS NULL AS omitted, {value if type_name == "long" else "NULL"} AS id,
           {repr(field.parent) if field.parent else "NULL"} AS parent_table,
           if(raw_value <> '' AND {value} IS NULL, {reason}, NULL) AS misfit,
           {field.required} AND coalesce(raw_value, '') = '' AS lacking,
           {_out_of_range_sql(field, value) or "false"} AS out_of_range,
           {_out_of_domain_sql(field, value) or "false"} AS unlisted
    FROM records r LEFT JOIN members m ON m.intake_id = r.intake_id AND m.name = '{field.name}'
    WHERE target_table = '{table.name}'"""


def typed_columns_sql(table: Table) -> str:
    """Build the select list that pivots one record's ``cells`` into the table's typed columns."""

    def column_sql(field: Field) -> str:
        default = "NULL" if field.default is None else f"'{field.default}'"
        raw = f"max(if(omitted, {default}, raw_value)) FILTER (column_name = '{field.name}')"
        return f"{_cast_sql(field, raw)} AS {field.name}"

    return ",\n       ".join(map(column_sql, table.fields))


def _validation_ctes(table: Table) -> str:
    """Build the CTEs that define ``<table>_judged``. Those of its parent tables must come first."""
    name = table.name
    parents = sorted({field.parent for field in table.foreign_keys} - {name})
    accepted_parent_keys = "".join(
        f" UNION ALL SELECT '{parent}', key_value FROM {parent}_judged WHERE outcome = 'accepted'"
        for parent in parents
    )
    return f"""
{name}_linked AS (
    SELECT *, intake_id IN (
        SELECT intake_id FROM links l
        ANTI JOIN (FROM stored_keys{accepted_parent_keys}) k
            ON k.target_table = l.parent_table AND k.key_value = l.missing_id) AS orphan
    FROM screened JOIN offered_keys USING (intake_id, target_table)
    LEFT JOIN addresses USING (intake_id)
    WHERE target_table = '{name}' AND outcome = 'passed'
),
{name}_keyed AS (
    SELECT *, key_value IN (SELECT {table.key} FROM {name})
              OR intake_id > min(intake_id) OVER (PARTITION BY key_value, orphan) AS key_taken
    FROM {name}_linked
),
{name}_judged AS MATERIALIZED (
    SELECT intake_id, target_table, key_value,
           CASE WHEN orphan THEN 'missing_parent'
                WHEN key_taken THEN 'duplicate_key'
                WHEN email IN (SELECT email FROM customers) OR email IS NOT NULL
                     AND intake_id > min(intake_id) OVER (PARTITION BY email, orphan, key_taken)
                THEN 'duplicate_email'
                ELSE 'accepted' END AS outcome
    FROM {name}_keyed
)"""


_ALL_CELLS = "\n    UNION ALL".join(
    _cell_sql(table, position, field)
    for table in SOURCE_TABLES
    for position, field in enumerate(table.fields)
)
_ALL_KEYS = " UNION ALL ".join(
    f"SELECT '{t.name}', {t.key} FROM {t.name}" for t in SOURCE_TABLES
)

INTAKE = f"""
arrivals AS (SELECT DISTINCT * FROM intake_rows),
records AS MATERIALIZED (
    FROM arrivals
    WHERE target_table IN {tuple(table.name for table in SOURCE_TABLES)}
      AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
members AS MATERIALIZED (
    SELECT intake_id, m.key AS name, m.value ->> '$' AS raw_value
    FROM records, json_each(payload) m
    QUALIFY row_number() OVER (PARTITION BY intake_id, m.key ORDER BY m.id DESC) = 1
),
cells AS MATERIALIZED ({_ALL_CELLS}
),
stored_keys(target_table, key_value) AS ({_ALL_KEYS}),
offered_keys AS (SELECT intake_id, target_table, id AS key_value FROM cells WHERE position = 0),
addresses AS (
    SELECT intake_id, raw_value AS email FROM cells WHERE column_name = 'email' AND raw_value <> ''
),
links AS (
    SELECT intake_id, target_table, column_name, parent_table, id AS missing_id
    FROM cells WHERE parent_table IS NOT NULL AND id IS NOT NULL
),
first_faults AS (
    SELECT intake_id, column_name,
           CASE WHEN misfit IS NOT NULL THEN 1 WHEN lacking THEN 2
                WHEN out_of_range THEN 3 WHEN unlisted THEN 4 END AS kind
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY intake_id ORDER BY kind NULLS LAST, position) = 1
),
screened AS (
    SELECT intake_id, target_table,
           if(column_name IS NULL, 'unreadable',
              coalesce(['type', 'required', 'range', 'domain'][kind], 'passed')) AS outcome,
           if(kind IS NULL, NULL, column_name) AS column_name
    FROM arrivals LEFT JOIN first_faults USING (intake_id)
)"""

VALIDATED_INTAKE = f"WITH {INTAKE} FROM screened"

SOURCE_INGEST = f"""
WITH {INTAKE},{",".join(map(_validation_ctes, SOURCE_TABLES))}
SELECT intake_id, target_table, outcome FROM screened WHERE outcome <> 'passed'
""" + "".join(
    f"UNION ALL SELECT intake_id, target_table, outcome FROM {table.name}_judged\n"
    for table in SOURCE_TABLES
)

INTAKE_TYPED_CUSTOMERS = f"""
WITH {INTAKE}
SELECT intake_id, {typed_columns_sql(CUSTOMERS)},
       (count(*) FILTER (omitted AND column_name IN (
           'country', 'soul_status', 'loyalty_tier', 'how_found_us', 'is_banned'
       )))::INT AS defaults_used
FROM cells WHERE target_table = 'customers' GROUP BY intake_id
"""

INTAKE_TYPED_LINES = f"""
WITH {INTAKE}
SELECT intake_id, {typed_columns_sql(ORDER_ITEMS)}, received_at AS recorded_at
FROM cells JOIN records USING (intake_id, target_table)
WHERE target_table = 'order_items' GROUP BY intake_id, received_at
"""

CHECK_REQUIRED = f"""
WITH {INTAKE}
SELECT intake_id, target_table, column_name,
       if(omitted, 'omitted', if(raw_value IS NULL, 'null_value', 'empty')) AS problem
FROM cells WHERE lacking
"""

CHECK_TYPES = f"""
WITH {INTAKE}
SELECT intake_id, target_table, column_name, misfit AS problem, raw_value
FROM cells WHERE misfit IS NOT NULL
"""

CHECK_RANGES = f"""
WITH {INTAKE}
SELECT intake_id, target_table, column_name, raw_value FROM cells WHERE out_of_range
"""

CHECK_DOMAINS = f"""
WITH {INTAKE}
SELECT intake_id, target_table, column_name, raw_value FROM cells WHERE unlisted
"""

CHECK_PRIMARY_KEYS = f"""
WITH {INTAKE},
counted AS (
    SELECT *, if(key_value IS NULL, NULL, count(*) OVER same_key) AS record_count
    FROM offered_keys WINDOW same_key AS (PARTITION BY target_table, key_value)
)
SELECT intake_id, c.target_table, c.key_value,
       CASE WHEN c.key_value IS NULL THEN 'missing' WHEN s.key_value IS NOT NULL THEN 'exists'
            WHEN record_count > 1 THEN 'repeated' END AS problem,
       record_count
FROM counted c
LEFT JOIN stored_keys s ON s.target_table = c.target_table AND s.key_value = c.key_value
WHERE problem IS NOT NULL
"""

CHECK_UNIQUE_EMAIL = f"""
WITH {INTAKE}
SELECT email, count(customer_id) AS stored_count, count(intake_id) AS intake_count,
       min(customer_id) AS first_customer_id, min(intake_id) AS first_intake_id
FROM (SELECT email, customer_id FROM customers UNION ALL BY NAME FROM addresses)
GROUP BY email HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""
WITH {INTAKE}
FROM links l
ANTI JOIN (FROM stored_keys UNION ALL BY NAME FROM offered_keys) k
    ON k.target_table = l.parent_table AND k.key_value = l.missing_id
"""

SOURCE_CONSTRAINT_AUDIT = build_audit_sql(SOURCE_TABLES)

SOURCE_PROFILE = build_profile_sql(
    {table.name: table.columns for table in SOURCE_TABLES}
)
