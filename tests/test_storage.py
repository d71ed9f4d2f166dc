"""Where jobs write."""

from complaintlens import storage


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = storage.shared_root(spark)
    a = storage.new_run_dir(spark, "example")
    b = storage.new_run_dir(spark, "example")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
