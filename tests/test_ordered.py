"""Word counts saved in key order."""

from lexitally.plans.ordered import document_lines, write_ordered


def test_saved_counts_do_not_take_a_path_for_every_word(spark, scratch):
    doc = "/docs/" + "long-name-" * 20
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    write_ordered(spark.createDataFrame([(doc, word, 2) for word in words], "doc_id string, token string, n bigint"), scratch, 2)
    saved = document_lines(spark, scratch, doc)
    assert sorted(row.line for row in saved.collect()) == [f"{doc}/{word}\t2" for word in words]
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch}/lines")
    held = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    assert held < len(doc) * len(words) / 5
