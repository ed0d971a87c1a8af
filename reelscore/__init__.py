"""reelscore: rating analytics and like/dislike modelling on Spark.

Given a star schema of rating lines (``ratings``), a movie catalog
(``movies``) and viewers (``viewers``), the package audits data quality,
profiles distributions and outliers, builds per-user, per-movie and
genre-affinity features, makes reproducible splits, trains tree ensembles
with MLlib and evaluates them.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["schema"]
