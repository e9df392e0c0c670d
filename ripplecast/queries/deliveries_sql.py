"""DuckDB reference SQL for the delivery checks. Tests compare each query's output against its reference."""

from ripplecast.schema import FLAG, LIST, LOG_FIELDS, NUMBER


def validated_lines_sql(n_required: int = 24) -> str:
    """Build SQL that splits each log line into ``fields`` and sets ``reason`` if the first ``n_required`` fail validation."""

    def fields_sql(field_type: str) -> str:
        field_types = list(LOG_FIELDS.values())[:n_required]
        return ", ".join(
            f"fields[{i}]"
            for i, dtype in enumerate(field_types, 1)
            if dtype == field_type
        )

    return f"""(
        SELECT *, CASE
            WHEN fields = [''] THEN 'blank'
            WHEN len(fields) = 20 AND {n_required} > 20 THEN 'unlabelled'
            WHEN len(fields) < {n_required} THEN 'short'
            WHEN fields[3] = '' OR fields[15] = '' THEN 'missing_id'
            WHEN false IN [regexp_full_match(f, '|-?[0-9]{{1,18}}') FOR f IN [{fields_sql(NUMBER)}]] THEN 'bad_number'
            WHEN false IN [f IN ('', 'true', 'false') FOR f IN [{fields_sql(FLAG)}]] THEN 'bad_flag'
            END AS reason
        FROM (
            SELECT DISTINCT file_name, line_no, string_split(trim(line, ' ' || chr(9) || chr(13)), chr(1)) AS fields
            FROM log_lines WHERE regexp_full_match(file_name, 'part-[0-9]{{5}}')))"""


def typed_lines_sql(n_required: int = 24) -> str:
    """Build SQL that selects valid lines and casts their fields. List fields remain tab-separated strings."""
    cast_exprs = ", ".join(
        f"try_cast(nullif(fields[{i}], '') AS {'string' if dtype == LIST else dtype}) AS {name}"
        for i, (name, dtype) in enumerate(LOG_FIELDS.items(), 1)
        if i <= n_required
    )
    return f"(SELECT file_name, line_no, {cast_exprs} FROM {validated_lines_sql(n_required)} WHERE reason IS NULL)"


BAD_LOG_LINES = f"""
    SELECT file_name, line_no, len(fields)::INT AS n_fields, reason FROM {validated_lines_sql()} WHERE reason IS NOT NULL"""

LOG_FILE_STATUS = r"""
    WITH files AS (
        SELECT file_name, try_cast(file_name[6:10] AS INT) AS number,
               count(DISTINCT line_no) AS n_lines, count(*) - count(DISTINCT line_no) AS n_resent
        FROM log_lines WHERE regexp_full_match(file_name, 'part-[0-9]{5}(\.lzo)?') GROUP BY file_name)
    SELECT file_number::INT AS file_number,
           CASE WHEN plain.number IS NOT NULL THEN 'present'
                WHEN file_number IN (SELECT number FROM files) THEN 'packed' ELSE 'missing' END AS status,
           coalesce(n_lines, 0) AS n_lines, coalesce(n_resent, 0) AS n_resent
    FROM (SELECT unnest(generate_series(min(number), max(number))) AS file_number FROM files)
    LEFT JOIN files plain ON plain.number = file_number AND plain.file_name NOT LIKE '%.lzo'"""
