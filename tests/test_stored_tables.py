import pytest

from herdline.session import new_output_path
from herdline.sources.writers import current_version, new_version, read_stored, write_table


def test_an_open_table_stays_readable_after_the_next_run(spark):
    path = new_output_path(spark, "versions")
    old = write_table(spark.range(5), path)
    new = write_table(spark.range(7), path)
    assert (old.count(), new.count(), read_stored(spark, path).count()) == (5, 7, 7)


def test_a_version_is_found_once_it_is_published(spark):
    path = new_output_path(spark, "versions")
    with pytest.raises(FileNotFoundError):
        current_version(spark, path)
    spark.range(3).write.parquet(new_version(path))  # as left by a run that stopped halfway
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    write_table(spark.range(4), path)
    spark.range(3).write.parquet(new_version(path))
    assert read_stored(spark, path).count() == 4
