"""Where jobs may keep working files."""

from types import SimpleNamespace

import pytest

from podium.session import shared_dir


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_a_shared_folder(master):
    # A stand-in for a session on a cluster without a checkpoint folder.
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
