"""Test helper for feeding micro-batches to a streaming job."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table


class BatchFeeder:
    """Feeds a job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, job, schema):
        self._job, self._schema = job, schema
        self._inbox = Path((job.folder / "inbox").create().path)
        self.stream = job.folder.spark.readStream.schema(schema).parquet(
            str(self._inbox)
        )

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )

    def feed(self, *rows):
        self.land(*rows)
        self.restart()

    def restart(self):
        self._job.run(self.stream)

    def repeat_last_batch(self):
        """Restart as if the job had failed after writing the last batch but before committing it to the checkpoint."""
        for commits_dir in Path(self._job.folder.path).glob("progress/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.restart()
