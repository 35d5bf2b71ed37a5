"""Stop word lists for the classifier and topic tokenizers."""

# Spark's default English stop words, minus contractions: word tokens never contain apostrophes.
ENGLISH_STOP_WORDS = tuple("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can cannot could did do does doing don down during each few for from
    further had has have having he her here hers herself him himself his how i if in into is it its
    itself just me more most my myself no nor not now of off on once only or other ought our ours
    ourselves out over own s same she should so some such t than that the their theirs them
    themselves then there these they this those through to too under until up very was we were what
    when where which while who whom why will with would you your yours yourself yourselves
    """.split())

# Common English words with no topical meaning. Shorter ones are already filtered out by length.
TOPIC_STOP_WORDS = tuple("""
    able about across after almost also among because been cannot could dear does either else ever
    every from have hers however into just least like likely might most must neither often only
    other rather said says should since some than that their them then there these they this twas
    wants were what when where which while whom will with would your
    """.split())
