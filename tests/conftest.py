import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from peerlens.models.inputs import TrainingData
from peerlens.plans.workspace import Workspace
from peerlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def features(spark):
    """Synthetic data where high ``x`` and every third state predict positives; ``noise`` has no signal."""
    rng = np.random.default_rng(0)
    n = 3000
    state = rng.integers(0, 40, n)
    x = rng.normal(size=n)
    pdf = pd.DataFrame(
        {
            "provider_id": np.arange(n),
            "state": [f"s{code:02}" if code else None for code in state],
            "x": x,
            "noise": np.where(
                rng.random(n) < 0.1, np.nan, 1e6 + rng.exponential(1e4, n)
            ),
            "constant": 3.0,
            "label": (1.5 * x + 3 * (state % 3 == 0) + rng.logistic(size=n) > 5).astype(
                np.int32
            ),
        }
    )
    return spark.createDataFrame(pa.table(pdf))


@pytest.fixture(scope="session")
def data(features):
    return TrainingData.prepare(features)
