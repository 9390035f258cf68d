import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "dockledger"
        ), f"A task would have to import {module}.{name}"
        return super().find_class(module, name)


@pytest.fixture(scope="package", autouse=True)
def tasks_need_no_installed_library():
    """Fail if unpickling a task would import the library.

    Local workers can import it from the working directory, but cluster executors cannot.
    """

    def checked_dumps(
        serializer, task, original_dumps=CloudPickleSerializer.dumps
    ) -> bytes:
        pickled = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            ExecutorUnpickler(io.BytesIO(pickled)).load()
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        yield


@pytest.fixture
def small_batches(configure):
    """Use small Arrow batches and disable auto-broadcast, so tiny tables behave like large ones."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
