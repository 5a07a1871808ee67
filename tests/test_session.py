import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cluster_profile_applies_its_settings():
    code = ("from grainline.session import build_session\n"
            "s = build_session(master='local[2]', cluster=True, conf={'spark.sql.files.maxPartitionBytes': '64m'})\n"
            "print(s.conf.get('spark.sql.shuffle.partitions'), s.conf.get('spark.sql.files.maxPartitionBytes'),\n"
            "      s.conf.get('spark.sql.session.timeZone'), s.conf.get('spark.ui.enabled'))\n")
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.split() == ["20000", "64m", "UTC", "false"]
