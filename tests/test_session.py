import pytest

from keyflux.session import checkpoint_root, job_dir


class _Stub:
    """A stand-in session with a given checkpoint setting."""

    def __init__(self, context_dir=None, conf_dir=None):
        self.sparkContext = type("Ctx", (), {"getCheckpointDir": lambda _self: context_dir})()
        self.conf = type("Conf", (), {"get": lambda _self, key, default=None: conf_dir or default})()


def test_checkpoint_root_comes_from_the_session():
    assert checkpoint_root(_Stub(context_dir="s3a://bucket/cp/abc")) == "s3a://bucket/cp/abc"
    assert checkpoint_root(_Stub(conf_dir="hdfs:///cp")) == "hdfs:///cp"
    assert job_dir(_Stub(conf_dir="hdfs:///cp"), "live", "q1") == "hdfs:///cp/live/q1"


def test_no_local_fallback_when_unset():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Stub())
