"""Plan repairs without modifying any data.

Every repair runs the same steps, regardless of the number of groups::

    selection -> survivor per group -> policy checks -> changes

Previews, notices and blocker lists are all derived from the same plan.
"""
