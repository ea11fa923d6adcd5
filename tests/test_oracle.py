"""Every relational query against the SQL that states its result, on DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import sf_dir
from tests.oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, name, folder):
    run, sql = CASES[name]
    directory = sf_dir(folder)
    result = run(spark, directory)
    con = duck(directory)
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    assert_same_rows(result, cursor.fetchall(), columns)
