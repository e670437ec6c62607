"""Run with `python -m panelwright`, or pass this file to `spark-submit`."""

from panelwright.cli import main

if __name__ == "__main__":
    main()
