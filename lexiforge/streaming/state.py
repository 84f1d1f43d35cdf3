"""Small JSON state committed atomically next to a streaming job's output."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class JsonState:
    """A JSON document replaced atomically (write temp, rename over)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        jvm = spark._jvm
        self._P = jvm.org.apache.hadoop.fs.Path
        self.path = self._P(path)
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self.path.getFileSystem(conf)
        self._fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)

    def load(self, default: dict) -> dict:
        if not self._fs.exists(self.path):
            return dict(default)
        stream = self._fs.open(self.path)
        try:
            jio = self.spark._jvm.java.io
            return json.loads(jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine())
        finally:
            stream.close()

    def save(self, state: dict) -> None:
        tmp = self._P(self.path.toString() + ".tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(state, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        jvm = self.spark._jvm
        opts = self.spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        self._fc.rename(tmp, self.path, opts)
