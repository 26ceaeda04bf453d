"""cinestar: a PySpark warehouse for a film and television catalogue.

Raw, text-only catalogue snapshots are landed (bronze), cleaned and typed
(silver), modelled as a star schema with gapless surrogate keys (gold),
validated, published and queried.  Every step is a DataFrame job: the
library declares plans and lets Catalyst and adaptive execution run them.
"""

__version__ = "0.1.0"
