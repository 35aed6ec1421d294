"""Reference SQL for DuckDB that states what several jobs return, used to test them.

Each ``sql/<job>.sql`` holds the body of one job's query; it runs after a shared prelude
that rebuilds the silver view and the topic counts in plain SQL over the stored tables.
Spark's built-in Spanish stop list is read from the MLlib jar, so no Spark session is
needed to render the text.
"""

from __future__ import annotations

import functools
import glob
import os
import zipfile

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_PRELUDE = "_silver_prelude.sql"


@functools.lru_cache(maxsize=None)
def builtin_stop_words(language: str = "spanish") -> tuple[str, ...]:
    """Spark's default stop list for ``language``, read straight from the MLlib jar."""
    import pyspark

    homes = [os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", "")]
    jars = [jar for home in homes for jar in glob.glob(os.path.join(home, "jars", "spark-mllib_*.jar"))]
    if not jars:
        raise FileNotFoundError("spark-mllib jar found neither next to pyspark nor in SPARK_HOME")
    with zipfile.ZipFile(jars[0]) as jar:
        raw = jar.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt").decode("utf-8")
    return tuple(line for line in raw.splitlines() if line)


def _duckdb_list(words) -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    return f"[{quoted}]::VARCHAR[]"


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))


def render(name: str) -> str:
    with open(os.path.join(_SQL_DIR, _PRELUDE), encoding="utf-8") as f:
        prelude = f.read().rstrip()
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        body = f.read().strip()
    sql = prelude + "\n" + body
    return sql.replace("{builtin_stop_words}", _duckdb_list(builtin_stop_words()))


def all_sql() -> dict[str, str]:
    """The SQL of every job that has some; none without Spark's stop list, which all of it needs."""
    try:
        return {name: render(name) for name in names()}
    except FileNotFoundError:
        return {}
