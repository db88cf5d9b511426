"""Synthetic test data for a worked example of cleaning, word counting and lookup."""

RAW = [
    "group_id,topic_name,sentiment,text",
    "1,GameA,Positive,Best game ever",
    '2,GameA,Positive,"Love it, best ""boss"" fight"',
    '3,ShopB,Negative,"Worst update, worst game"',
    "4,ShopB,Neutral,Store opens today",
    "5,ShopB,Irrelevant,Lunch time",
    "6,NewsC,Positive,Net Neutrality wins",
    "7,NewsC,neutral,lower case label",
    "8,GameA,Negative,slow,buggy,not the best",
    "9,GameA,Positive,",
    "10,GameA,Positive",
    '11,"Shop, Inc",positive,I shouldn\'t love it',
    '12,GameA,Negative,"lag, lag',
    'again, and, again, today"',
]

CLEANED = [
    "sentiment,text",
    "Positive,Best game ever",
    "Positive,Love it  best boss fight",
    "Negative,Worst update  worst game",
    "neutral,lower case label",
    "Negative,slow,buggy,not the best",
    "Positive,",
    "positive,I shouldn't love it",
    "Negative,lag  lag",
    " again, today",
]

COUNTS = [
    "Positive,best,2",
    "Positive,boss,1",
    "Positive,ever,1",
    "Positive,fight,1",
    "Positive,game,1",
    "Positive,love,1",
    "positive,love,1",
    "positive,shouldn,1",
    "Negative,lag,2",
    "Negative,worst,2",
    "Negative,best,1",
    "Negative,buggy,1",
    "Negative,game,1",
    "Negative,slow,1",
    "Negative,update,1",
]

DIRTY_COUNTS = [
    "sentiment,word,count",
    "Positive,best,350355",
    "Negative,best,211",
    "Positive,love,3",
    " POSITIVE , Love , 2",
    '"Negative","lag","4"',
    "Positive,tie,1",
    "Negative,tie,31",
    "Positive,signed,+3",
    "Positive,signed,-2",
    "Neutral,meh,9",
    "Positive,zero,0",
    "Positive,bad,x",
    "Positive,frac,1.5",
    "Positive,empty,",
    "Positive,short",
    "Positive,long,1,2",
    "Positive,trail,1,",
    "Positive,,7",
]
