"""A table streams every row, whether it is one file or a folder of part files."""

from marquee.sources.tables import read_feed_pages, table_path
from marquee.streaming.source import read_table_stream


def streamed(spark, folder, name):
    query = read_table_stream(spark, folder).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.table(name).count()


def test_file_and_folder(spark, tables_dir, scratch):
    pages = read_feed_pages(spark, table_path(tables_dir, "feed_pages"))
    pages.repartition(3).write.parquet(table_path(scratch, "feed_pages"))
    assert streamed(spark, tables_dir, "one_file") == streamed(spark, scratch, "part_files") == pages.count() > 0
