"""Untyped order documents and quote folders, on made-up files."""

from lakeshore.plans import order_documents


def test_documents_are_read_by_name(spark, tmp_path):
    texts = ['{"lines": [{"price": 1.10, "part": 3, "quantity": 2}, {"part": 4}], "order_id": 1,'
             ' "customer": {"name": " Zoë \\n", "id": 9}}',
             '{"order_id": 2, "lines": []}', '{"order_id": 3, "new": {"a": [1]}}', "no json", None,
             '{"order_id": 4, "lines": [{}], "customer": {"id": 5}}']
    lines = order_documents.flatten_orders(spark, spark.createDataFrame([(t,) for t in texts], "document string"),
                                           str(tmp_path))
    assert sorted(map(tuple, lines.collect()), key=repr) == [
        (1, 9, " Zoë \n", 3, 2.0, 1.1), (1, 9, " Zoë \n", 4, None, None), (4, 5, None, None, None, None)]
