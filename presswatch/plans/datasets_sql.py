"""DuckDB SQL for the class balance of the labelled snapshots."""

CLASS_BALANCE = """
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY factory, run_date) AS "percent"
FROM (SELECT factory, run_date, shot_class, count(*) AS n_rows FROM labelled_shots GROUP BY ALL)
"""
