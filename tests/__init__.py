import os

# The pandas reference implementations solve thousands of tiny problems, where BLAS threading only adds overhead.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
