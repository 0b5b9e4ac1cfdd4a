import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root, data_dir) -> str:
    """The dataset variant with extra nulls if it exists, otherwise the default dataset."""
    return str(data_root / "odd") if (data_root / "odd").exists() else data_dir
