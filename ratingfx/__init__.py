"""ratingfx: rating analytics and additive recommendation baselines on Spark.

The library reads rating facts and a film catalogue, cleans and enriches
them, draws exact stratified holdouts, describes the ratings, and fits,
tunes and scores additive models of item, user, week and genre effects.
Every step is a DataFrame transformation; jobs in ``ratingfx.plans`` chain
them and keep their intermediate tables in a resumable workspace.
"""

__version__ = "0.1.0"
