"""Jobs that change a lake. Every one can be run again, also after it stopped part-way."""
