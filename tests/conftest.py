import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from haulage.session import build_session

    # Tests run on one machine, so a fresh local folder serves as the shared checkpoint folder.
    folder = tempfile.mkdtemp(prefix="haulage-tests-")
    session = build_session("local[4]", partitions=8, app="haulage-tests", checkpoint_dir=folder,
                            extra={"spark.haulage.warehouse.dir": os.path.join(folder, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
