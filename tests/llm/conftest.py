import duckdb
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture
def folder_of(tmp_path):
    """Writes tables to a new data folder and returns its path."""

    def write(**tables):
        for name, frame in tables.items():
            frame.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


@pytest.fixture
def run_sql():
    """Runs DuckDB SQL over the tables of a data folder."""

    def run(sql, folder, *tables):
        with duckdb.connect() as db:
            for name in tables:
                db.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
            return db.execute(sql).fetchall()

    return run
