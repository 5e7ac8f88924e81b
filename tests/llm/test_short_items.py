"""Short benchmark items in scripts without spaces, repeated ids among the labelled texts, and addresses of stores."""

from salesplan.llm import common


def test_addresses_are_opened_as_spark_names_them():
    assert common.file_system("/shared/x")[1] == common.file_system("file:/shared/x")[1] == "/shared/x"
    assert common.file_system("file:///shared/x")[1] == "/shared/x" and common.file_system("dbfs:/x/y")[1] == "/dbfs/x/y"
    store, path = common.file_system("s3a://bucket/x?region=eu-west-1")
    assert store.type_name == "s3" and path == "bucket/x"
