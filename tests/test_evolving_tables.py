import json
from nestflow.session import new_work_dir
from nestflow.sources.evolving import append_documents, count_values, read_documents

# Each load brings fields or kinds of value that conflict with those stored before.
LOADS = [
    [("a", '[{"n": 1, "o": {}, "x": {"k": 1}, "t": [], "e": [{}], "z": null}, 3]'), ("b", '{"n": 2, "d": 5}')],
    [("c", '{"n": 1.5, "o": {"f": true}, "x": 7, "t": ["u"], "e": [{"g": 1}], "z": {"y": [[1]]}}'), ("bad", "{")],
    [("d", '{"User": "U", "user": {"x.y": 1}, "d": 12345678901234567890, "n": "many"}'), ("e", "[]")],
]


def values_in(value, path=""):
    """Every non-null value of a document with its path."""
    if value is not None and path:
        yield path
    if isinstance(value, dict):
        for key, child in value.items():
            name = f"`{key}`" if "." in key else key
            yield from values_in(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from values_in(child, path + "[]")


def load_all(spark, loads):
    target = f"{new_work_dir(spark, 'test-evolving')}/table"
    for number, rows in enumerate(loads):
        documents = spark.createDataFrame(rows, "file_name string, body string")
        append_documents(documents, target, number)
        if number == 1:  # a load that is run again replaces its first attempt
            append_documents(documents, target, number)
    return target


def test_documents_without_fields(spark):
    target = load_all(spark, [[("a", "{}"), ("b", "[]")]])
    assert read_documents(spark, target).count() == 1 and count_values(read_documents(spark, target)).count() == 0
