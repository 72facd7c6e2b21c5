"""The profiling jobs restated as plain SQL (checked for a subset of columns in the tests)."""

from galecast.plans.weather_sql import TYPED_WEATHER_SQL


def profile_columns_sql(columns: dict[str, str]) -> str:
    """Profile rows for the given typed columns (name -> 'string' | 'double' | 'date')."""
    parts = []
    for name, kind in columns.items():
        num = name if kind == "double" else "NULL::DOUBLE"
        txt = "NULL::VARCHAR" if kind == "double" else f"CAST({name} AS VARCHAR)"
        parts.append(
            f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
            f"min({num}) AS min_number, max({num}) AS max_number, min({txt}) AS min_text, max({txt}) AS max_text "
            "FROM typed"
        )
    return f"WITH {TYPED_WEATHER_SQL} " + " UNION ALL ".join(parts)


def cell_quality_sql(columns: dict[str, str]) -> str:
    """Cell-quality rows for the given raw columns (name -> 'double' | 'date')."""
    parts = []
    for name, kind in columns.items():
        if kind == "double":
            valid = rf"regexp_full_match({name}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')"
        else:
            valid = f"regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({name} AS DATE) IS NOT NULL"
        blank = rf"regexp_replace({name}, '^\s+|\s+$', '', 'g') = ''"
        parts.append(
            f"SELECT '{name.lower()}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_cells, "
            f"count(CASE WHEN {blank} THEN 1 END) AS blank_cells, "
            f"count(*) - (count(*) - count({name})) - count(CASE WHEN {blank} THEN 1 END) "
            f"- count(CASE WHEN {valid} THEN 1 END) AS invalid_cells, "
            f"count(CASE WHEN {valid} THEN 1 END) AS valid_cells FROM postal_daily_raw"
        )
    return " UNION ALL ".join(parts)


TOP_CONDITIONS_EXACT_SQL = """SELECT phrase_short AS weather_condition, count(*) AS observation_count
FROM postal_daily_raw WHERE phrase_short IS NOT NULL GROUP BY 1"""
