"""Unpack uploaded zip archives in bulk and pack folders into new archives."""

from pyspark import cloudpickle

from kerbstone.archives import zip_tasks

# Serialize the task code with each job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(zip_tasks)
