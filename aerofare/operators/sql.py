"""Pieces of DuckDB SQL shared by the statements that state query results."""


def date_sql(col: str) -> str:
    """DuckDB expression parsing a leading year-month-day like the silver layer."""
    return (
        f"CAST(try_strptime(regexp_extract({col}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'),"
        f" '%Y-%m-%d') AS DATE)"
    )


def first_piece_sql(col: str) -> str:
    """DuckDB expression for the first ``||``-separated piece."""
    return f"split_part({col}, '||', 1)"
