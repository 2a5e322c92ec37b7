"""Model evaluation and governance over a long-format scores table.

The table has one row per model and applicant: ``model_id``, the applicant key, ``score`` and the
observed ``target`` (null where unknown). All models are evaluated in the same Spark job.
"""
