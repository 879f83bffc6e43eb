"""gristmill: the data work around machine-learning models, as Spark jobs.

Raw tables go in (survey records, hourly rides, review files, script lines,
image files, detector and classifier outputs, training logs); profiles,
cleaned feature tables, vocabularies, encoded training sets, reproducible
splits, fitted MLlib pipelines, scores and evaluation tables come out.

Layout:

- ``functions``: column expressions (seeded uniforms, array math, text rules)
  and small per-value helpers used inside Arrow batches.
- ``sources``: readers and writers (tables, encoded CSV, stored results,
  per-epoch snapshots, image decoding).
- ``operators``: DataFrame-to-DataFrame operators and fitted stages.
- ``plans``: end-to-end jobs over the raw tables, one function per job.
- ``streaming``: Structured Streaming jobs for scoring requests.
"""

__version__ = "0.1.0"
