"""The standard stop word list."""

# The 160 English function words and contraction fragments excluded from word counts.
STOP_WORDS = tuple("""
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can cannot couldn d did didn do does doesn doing don down during
    each else every everything few for from further had hadn has hasn have haven having he her here
    hers herself him himself his how i if in into is isn it its itself just ll m ma me mightn more
    most must mustn my myself needn no nor not now o of off on once one only or other our ours
    ourselves out over own re s same say shan she should so some such t than that the their theirs
    them themselves then there these they this those through to too under until up ve very was wasn
    we were weren what when where which while who whom why will with without won wouldn y you your
    yours yourself yourselves
    """.split())
