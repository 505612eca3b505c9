import pytest

from tallyhouse.sources.splits import SMALL_SPLIT_BYTES, SPLIT_SETTING, small_splits


@pytest.mark.parametrize(
    ("own", "meanwhile"), [("1GB", SMALL_SPLIT_BYTES), ("2m", 2 * 2**20)]
)
def test_last_context_to_exit_restores_split_size_even_on_error(spark, own, meanwhile):
    session = spark.newSession()
    session.conf.set(SPLIT_SETTING, own)
    first_context = small_splits(session)
    first_context.__enter__()
    with pytest.raises(ZeroDivisionError), small_splits(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(SPLIT_SETTING) == str(meanwhile)
        raise ZeroDivisionError
    assert session.conf.get(SPLIT_SETTING) == own
