"""The NumPy, Arrow and file code that runs inside tasks, each time on a bounded piece of the corpus."""
