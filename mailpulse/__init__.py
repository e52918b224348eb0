"""mailpulse: an e-mail sentiment study as composable Spark DataFrame jobs.

Mailbox archives are turned into raw messages, parsed and cleaned, matched to
a roster of mailbox owners, scored for sentiment and related to a daily share
price, overall and per mailbox.  A naive Bayes spam filter is trained on a
labelled corpus and can drop spam before the study.  Every step is a
``DataFrame -> DataFrame`` function; the heavy lifting stays in Spark SQL
expressions so Catalyst can prune, push down and code-generate it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few pandas group functions run on executors.  Shipping this package's
# functions by value means executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
