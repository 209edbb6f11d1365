"""CSV reading, typed loads, folder ingest, the table store and the refresh guards."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cobuy import tables as T
from cobuy.plans.refresh import SIMILARITY_TABLE, build_similarity, daily_refresh, publish_similarity
from cobuy.sources import csv as C
from cobuy.sources.ingest import ingest_folder, plan_ingest, table_name_for
from cobuy.sources.schemas import declared_schema
from cobuy.sources.store import TableStore, read_query
from tests.test_fixtures import G1_ITEMS, G1_ORDERS, ITEMS_DDL, ORDERS_DDL

# Made up for the test: two records, one with a quoted line break and doubled quotes.
EDGE_CSV = (
    "id,zip,qty,ts,d,msg,e\n"
    '007,01310,1,2018-01-02 03:04:05,2018-01-02,"say ""hi"", ok\nline2",\n'
    "008,22041,,2018-01-03 03:04:05,2018-01-03,NA,\n"
)


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_read_csv_infers_types_and_keeps_quoted_records(spark, scratch):
    path = _write(os.path.join(scratch, "edge.csv"), EDGE_CSV)
    frame = C.read_csv(spark, path)
    types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    assert types == {
        "id": "int",
        "zip": "int",
        "qty": "int",
        "ts": "timestamp_ntz",
        "d": "date",
        "msg": "string",
        "e": "string",
    }
    rows = frame.orderBy("id").collect()
    assert len(rows) == 2
    assert rows[0].msg == 'say "hi", ok\nline2'
    assert rows[1].msg == "NA" and rows[1].qty is None and rows[0].zip == 1310


def test_null_tokens_are_exact(spark, scratch):
    # Made up for the test: token-like texts next to real tokens.
    text = "a,b,n\nNA,na,1\n NA,NULL,NaN\nnull,x,\n"
    path = _write(os.path.join(scratch, "tokens.csv"), text)
    schema = declared_schema("sellers").__class__.fromDDL("a STRING, b STRING, n INT")
    rows = C.read_csv_with_null_tokens(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [(None, "na", 1), (" NA", None, None), (None, "x", None)]


def test_typed_load_applies_schema_and_fails_on_bad_records(spark, scratch):
    good = _write(os.path.join(scratch, "sellers.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1310, sao paulo ,SP\n")
    frame = C.load_typed(spark, good, "sellers")
    assert frame.schema == declared_schema("sellers")
    assert frame.first().seller_city == " sao paulo "
    bad = _write(os.path.join(scratch, "bad.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,notazip,x,SP\n")
    with pytest.raises(Exception):
        C.load_typed(spark, bad, "sellers").collect()
    short = _write(os.path.join(scratch, "short.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1310,x\n")
    with pytest.raises(Exception):
        C.load_typed(spark, short, "sellers").collect()


def test_table_names_from_files():
    assert table_name_for("mkt_order_items_dataset.csv", "mkt_") == "order_items"
    assert table_name_for("extra.csv", "mkt_") == "extra"
    assert table_name_for("mkt_orders_dataset.csv") == "mkt_orders"


def test_ingest_checks_the_folder_first(spark, scratch):
    empty_dir = os.path.join(scratch, "none")
    os.makedirs(empty_dir)
    with pytest.raises(FileNotFoundError):
        plan_ingest(spark, empty_dir)
    clash = os.path.join(scratch, "clash")
    os.makedirs(clash)
    _write(os.path.join(clash, "p_orders_dataset.csv"), "a\n1\n")
    _write(os.path.join(clash, "orders.csv"), "a\n1\n")
    with pytest.raises(ValueError, match="one table name"):
        plan_ingest(spark, clash, "p_")
    hidden = os.path.join(scratch, "hidden")
    os.makedirs(hidden)
    _write(os.path.join(hidden, "_skipped.csv"), "a\n1\n")
    _write(os.path.join(hidden, "empty.csv"), "")
    with pytest.raises(ValueError, match="cannot be loaded"):
        plan_ingest(spark, hidden)


def test_ingest_loads_each_file_as_a_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    os.makedirs(os.path.join(landing, "nested"))
    _write(os.path.join(landing, "p_order_items_dataset.csv"), "order_id,product_id\no1,A\no1,A\n")
    _write(os.path.join(landing, "extra.csv"), 'k,v\n1,"two\nlines"\n')
    _write(os.path.join(landing, "nested", "ignored.csv"), "x\n1\n")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    summary = {r.table_name: (r.n_rows, r.n_columns) for r in ingest_folder(spark, landing, store, "p_").collect()}
    assert summary == {"order_items": (2, 2), "extra": (1, 2)}
    assert store.names() == ["extra", "order_items"]
    ingest_folder(spark, landing, store, "p_").collect()
    assert store.read("order_items").count() == 2


def test_store_replace_is_whole_and_checked(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.replace(spark.createDataFrame([(1, "a")], "x INT, y STRING"), "t")
    store.replace(spark.createDataFrame([("z",)], "w STRING"), "t")
    assert store.read("t").columns == ["w"] and store.read("t").count() == 1

    def reject(frame):
        raise ValueError("rejected")

    with pytest.raises(ValueError):
        store.replace(spark.createDataFrame([("q",)], "w STRING"), "t", check=reject)
    assert [r.w for r in store.read("t").collect()] == ["z"]
    store.replace(spark.createDataFrame([], "p STRING, s DOUBLE"), "t")
    assert store.read("t").count() == 0
    assert store.read("t").schema.simpleString() == "struct<p:string,s:double>"


def test_query_binds_parameters(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.replace(spark.createDataFrame([("o1", "canceled"), ("o2", "delivered")], "order_id STRING, order_status STRING"), "orders")
    sql = "SELECT order_id FROM orders WHERE order_status = :status"
    assert [r.order_id for r in store.query(sql, {"status": "canceled"}, ["orders"]).collect()] == ["o1"]
    # Made up for the test: text that would widen a spliced filter.
    assert store.query(sql, {"status": "x' OR '1'='1"}, ["orders"]).count() == 0


def _g1_store(spark, root):
    store = TableStore(spark, root)
    store.replace(spark.createDataFrame(G1_ORDERS, ORDERS_DDL), "orders")
    store.replace(spark.createDataFrame(G1_ITEMS, ITEMS_DDL), "order_items")
    return store


def test_guards_keep_the_published_pairs(spark, scratch):
    store = _g1_store(spark, os.path.join(scratch, "wh"))
    with pytest.raises(ValueError, match="customers.*products"):
        build_similarity(store)
    store.replace(spark.createDataFrame([("c1",)], "customer_id STRING"), "customers")
    store.replace(spark.createDataFrame([("A",)], "product_id STRING"), "products")
    publish_similarity(store, build_similarity(store))
    published = sorted(tuple(r)[:2] for r in store.read(SIMILARITY_TABLE).collect())
    assert published == [("A", "B"), ("A", "C"), ("B", "C"), ("C", "F")]
    with pytest.raises(ValueError, match="at least 8"):
        build_similarity(store, min_purchases=8)
    assert sorted(tuple(r)[:2] for r in store.read(SIMILARITY_TABLE).collect()) == published
    publish_similarity(store, build_similarity(store, threshold=0.99))
    assert store.read(SIMILARITY_TABLE).count() == 0
    assert store.read(SIMILARITY_TABLE).columns == ["product_id_1", "product_id_2", "similarity"]
    bad = spark.createDataFrame([("B", "A", 0.5)], "product_id_1 STRING, product_id_2 STRING, similarity DOUBLE")
    with pytest.raises(ValueError, match="order"):
        publish_similarity(store, bad)
    assert store.read(SIMILARITY_TABLE).count() == 0


def test_ingest_with_declared_types_and_single_line_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "sellers.csv"), "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01310,sp ,SP\n")
    _write(os.path.join(landing, "notes.csv"), 'k,v\n1,"two\nlines"\n')
    store = TableStore(spark, os.path.join(scratch, "wh"))
    ingest_folder(spark, landing, store, multi_line={"notes"}, schemas={"sellers": declared_schema("sellers")}).collect()
    assert store.read("sellers").schema == declared_schema("sellers")
    assert [tuple(r) for r in store.read("sellers").collect()] == [("s1", 1310, "sp ", "SP")]
    assert [tuple(r) for r in store.read("notes").collect()] == [(1, "two\nlines")]


def test_daily_refresh_end_to_end_and_rerun(spark, scratch, data_dir):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sample = os.path.join(data_dir, "sf0.001")
    for table in T.LOGICAL_TABLES:
        # Nullable integer columns stay integers in the file ("1310", not "1310.0").
        frame = T.read_export(spark, sample, table).toPandas().convert_dtypes()
        frame.to_csv(os.path.join(landing, f"x_{table}_dataset.csv"), index=False, date_format="%Y-%m-%d %H:%M:%S")
    warehouse = os.path.join(scratch, "wh")
    first = sorted(tuple(r) for r in daily_refresh(spark, landing, warehouse, "x_").collect())
    second = sorted(
        tuple(r)
        for r in daily_refresh(
            spark, landing, warehouse, "x_", declared_types=True, multi_line={"order_reviews"}
        ).collect()
    )
    assert first == second and len(first) > 0
    direct = T.read_export(spark, sample, T.ORDERS), T.read_export(spark, sample, T.ORDER_ITEMS)
    from cobuy.operators.similarity import item_similarity

    expected = sorted(tuple(r) for r in item_similarity(*direct).collect())
    assert [r[:2] for r in first] == [r[:2] for r in expected]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(first, expected))
    assert TableStore(spark, warehouse).read(SIMILARITY_TABLE).where(F.col("similarity") < 0.1).count() == 0


def test_flagship_job_guards(spark, scratch, data_dir):
    import shutil

    from cobuy.plans import jobs

    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    for table in (T.ORDERS, T.ORDER_ITEMS):
        shutil.copy(T.export_path(os.path.join(data_dir, "sf0.001"), table), folder)
    with pytest.raises(ValueError, match="customers.*products"):
        jobs.item_similarity(spark, folder)
    for table in (T.CUSTOMERS, T.PRODUCTS):
        shutil.copy(T.export_path(os.path.join(data_dir, "sf0.001"), table), folder)
    assert jobs.item_similarity(spark, folder).count() > 0
    thin = os.path.join(scratch, "thin")
    os.makedirs(thin)
    for table in T.REQUIRED_FOR_SIMILARITY:
        frame = T.read_export(spark, folder, table)
        if table == T.ORDER_ITEMS:
            frame = frame.dropDuplicates(["product_id"])
        frame.write.parquet(T.export_path(thin, table))
    with pytest.raises(ValueError, match="at least 5"):
        jobs.item_similarity(spark, thin)


def test_csv_reads_lose_no_values(spark, scratch):
    """Made-up files: timestamps with a zone, a surplus field, and a bad value in an unread column."""
    def write(name, text):
        path = f"{scratch}/{name}.csv"
        with open(path, "w") as file:
            file.write(text)
        return path

    zoned = C.read_csv(spark, write("zoned", "at,n\n2021-01-01T00:00:00Z,1\n2021-01-01T02:00:00+02:00,2\n"))
    assert zoned.where("at IS NOT NULL").count() == 2
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        C.read_csv(spark, write("ragged", "a,b\n1,2\n3,4,5\n")).collect()
    bad = write("bad", "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,notazip,x,SP\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed|notazip"):
        C.load_typed(spark, bad, "sellers").select("seller_id").collect()


def test_queries_leave_the_views_of_the_session_alone(spark):
    spark.range(3).createOrReplaceTempView("orders")
    asked = read_query(spark, "SELECT count(*) AS n FROM orders, fresh", views={"orders": spark.range(5), "fresh": spark.range(1)})
    assert asked.first().n == 5
    assert spark.table("orders").count() == 3
    assert not spark.catalog.tableExists("fresh")
    spark.catalog.dropTempView("orders")


def test_line_breaks_in_quoted_fields_of_any_table(spark, scratch):
    # A made-up export whose seller id holds a line break.
    rows = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    rows += 'o1,1,p1,"s\n1",2023-01-01 00:00:00,1.0,0.0\n'
    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/order_items.csv", "w", encoding="utf-8") as file:
        file.write(rows)
    for schemas in ({"order_items": declared_schema("order_items")}, None):
        store = TableStore(spark, f"{scratch}/typed-{bool(schemas)}")
        ingest_folder(spark, f"{scratch}/landing", store, schemas=schemas).collect()
        assert [r.seller_id for r in store.read("order_items").collect()] == ["s\n1"]


@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ('a,b\n1,x\n2,"say ""hi"", y"\n', False),
        ('a,b\n1,"x\ny"\n', True),
        ('a,b\n1,"x ""\n"" y"\n', True),
        ("a\n1\n  \n", True),
        ("a,b\n", False),
    ],
)
def test_only_files_whose_records_are_lines_are_split(spark, scratch, text, whole):
    path = f"{scratch}/some.csv"
    _write(path, text)
    assert C.needs_whole_file(spark, path) == whole
    columns = text.partition("\n")[0].replace(",", " string, ") + " string"
    schema = StructType.fromDDL(columns)
    assert C.read_typed(spark, path, schema).collect() == C.read_typed(spark, path, schema, multi_line=True).collect()


def test_a_stop_before_publishing_keeps_the_old_table(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace(spark.range(3), "t")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr("cobuy.sources.fs.create_empty", stop)
    with pytest.raises(KeyboardInterrupt):
        store.replace(spark.range(9), "t")
    assert TableStore(spark, scratch).read("t").count() == 3
    monkeypatch.undo()
    store.replace(spark.range(5), "t")
    assert store.read("t").count() == 5 and len(list(store.snapshots("t"))) == 2


def test_files_are_cut_between_records_that_span_lines(spark, scratch):
    # Made up for the test: texts with line breaks, quotes and commas, some longer than a task's part of the file.
    texts = [("a\n" * (i % 7) + '"x", \r\n') * (400 if i % 50 == 0 else 1) + str(i) for i in range(600)]
    path = os.path.join(scratch, "notes.csv")
    _write(path, "id,text\n" + "".join('{},"{}"\n'.format(i, t.replace('"', '""')) for i, t in enumerate(texts)))
    keys = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        found = C.read_csv(spark, path)
        assert found.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, found.collect())) == list(enumerate(texts))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
