"""Jobs that prepare text, pages, chats and vectors for training language models."""

import sys

from pyspark import cloudpickle

# functions of this package travel with a job, so executors need not have it installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])
